"""I/O for input tables, extract files, output tables, views and scratch space."""
