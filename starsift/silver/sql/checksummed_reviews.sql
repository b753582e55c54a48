SELECT *,
    sha256(to_json(struct_pack(business_id, cool, funny, posted_at, review_id, review_text, stars, useful, user_id)))
        AS record_checksum
FROM raw_reviews
