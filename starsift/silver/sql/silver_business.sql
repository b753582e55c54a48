SELECT business_id, trim(business_name, ' ') AS business_name, trim(address, ' ') AS address,
    array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(trim(city, ' ')), ' ')], ' ') AS city,
    upper(trim(state_code, ' ')) AS state_code, trim(postal_code, ' ') AS postal_code,
    latitude, longitude, stars, review_count, is_open = 1 AS is_open,
    regexp_split_to_array(categories, ',[ \t-\r]*') AS categories, business_attributes, opening_hours
FROM (
    SELECT DISTINCT ON (business_id) * FROM raw_businesses WHERE business_id IS NOT NULL
    ORDER BY review_count DESC, business_name DESC, address DESC, city DESC, state_code DESC, postal_code DESC,
        latitude DESC, longitude DESC, stars DESC, is_open DESC, categories DESC,
        business_attributes IS NOT NULL DESC, business_attributes.accepts_cards DESC,
        business_attributes.price_range DESC, business_attributes.wifi DESC,
        business_attributes.parking DESC, opening_hours IS NOT NULL DESC, opening_hours.monday DESC,
        opening_hours.tuesday DESC, opening_hours.wednesday DESC, opening_hours.thursday DESC,
        opening_hours.friday DESC, opening_hours.saturday DESC, opening_hours.sunday DESC
)
