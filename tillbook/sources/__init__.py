"""I/O for landing files, raw tables, committed tables and the catalog."""
