SELECT review_id, source_file, record_checksum FROM checksummed_reviews
