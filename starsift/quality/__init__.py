"""Data quality: table-driven rules, result history, quality gates and table profiling."""
