"""Data I/O: declared schemas, input tables, job outputs and shared staging storage."""
