"""I/O for input tables, uploaded files, CSV, scratch storage and persisted results."""
