SELECT user_id, trim(user_name, ' ') AS user_name,
    CASE WHEN regexp_full_match(member_since, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
              AND trim(member_since, ' ') >= '0001' THEN try_cast(trim(member_since, ' ') AS TIMESTAMP) END
        AS member_since,
    review_count, useful, funny, cool, fans, average_stars,
    if(trim(elite, ' ') != '', regexp_split_to_array(elite, ',[ \t-\r]*'), []) AS elite,
    if(trim(friends, ' ') != '', regexp_split_to_array(friends, ',[ \t-\r]*'), []) AS friends
FROM (
    SELECT DISTINCT ON (user_id) * FROM raw_users WHERE user_id IS NOT NULL
    ORDER BY review_count DESC, user_name DESC, member_since DESC, useful DESC, funny DESC, cool DESC, fans DESC,
        average_stars DESC, elite DESC, friends DESC
)
