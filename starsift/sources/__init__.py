"""Data sources and sinks: table directories, the landing zone, the lakehouse and scratch storage."""
