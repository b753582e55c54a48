"""The silver layer: typed, cleaned and deduplicated records, with invalid reviews quarantined."""
