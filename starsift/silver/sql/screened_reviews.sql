SELECT *,
    CASE WHEN regexp_full_match(stars, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(stars AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(posted_at, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
              AND trim(posted_at, ' ') >= '0001' THEN try_cast(trim(posted_at, ' ') AS TIMESTAMP) END AS review_ts,
    CASE
        WHEN review_id IS NULL THEN 'REVIEW_ID_NULL'
        WHEN business_id IS NULL THEN 'BUSINESS_ID_NULL'
        WHEN NOT business_known THEN 'BUSINESS_NOT_FOUND'
        WHEN rating IS NULL THEN 'STARS_NULL_OR_INVALID'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'STARS_OUT_OF_RANGE'
        WHEN review_ts IS NULL THEN 'INVALID_REVIEW_DATE'
        WHEN copy_no > 1 THEN 'DUPLICATE_REVIEW_ID'
    END AS quarantine_reason
FROM (
    SELECT *,
        business_id IN (SELECT business_id FROM raw_businesses WHERE business_id IS NOT NULL) AS business_known,
        row_number() OVER (PARTITION BY review_id ORDER BY record_checksum, source_file) AS copy_no
    FROM checksummed_reviews
)
