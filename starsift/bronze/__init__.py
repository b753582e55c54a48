"""Bronze layer: raw ingested records, including malformed ones, with lineage metadata."""
