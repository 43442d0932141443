"""Storage I/O for snapshot directories, tables and scratch space."""
