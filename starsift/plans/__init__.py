"""Pipeline orchestration: end-to-end lakehouse runs and data products derived on demand from source tables."""
