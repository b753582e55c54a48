SELECT review_id, length(wording)::INT AS text_length, sha256(nullif(wording, '')) AS normalized_text_hash,
    count(nullif(wording, '')) OVER (PARTITION BY wording) AS text_repeat_count
FROM (SELECT review_id, lower(regexp_replace(review_text, '[ \t-\r]+', ' ', 'g')) AS wording FROM silver_review)
