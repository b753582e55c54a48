SELECT review_id, user_id, business_id, rating AS stars, trim(review_text, ' ') AS review_text, review_ts,
    CASE WHEN regexp_full_match(useful, ' *[+-]?\d+ *') THEN try_cast(useful AS BIGINT) END AS useful,
    CASE WHEN regexp_full_match(funny, ' *[+-]?\d+ *') THEN try_cast(funny AS BIGINT) END AS funny,
    CASE WHEN regexp_full_match(cool, ' *[+-]?\d+ *') THEN try_cast(cool AS BIGINT) END AS cool,
    coalesce(user_id IN (SELECT user_id FROM raw_users), false) AS user_in_sample,
    logical_review_hash,
    count(*) OVER (PARTITION BY logical_review_hash) AS logical_duplicate_count,
    logical_duplicate_count > 1 AS possible_logical_duplicate,
    source_file
FROM (
    SELECT *, sha256(concat(user_id, '||', business_id, '||', lower(trim(review_text, ' ')))) AS logical_review_hash
    FROM screened_reviews
)
QUALIFY quarantine_reason IS NULL
