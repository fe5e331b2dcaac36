"""I/O for source extracts, CSV seeds, stored tables and scratch space."""
