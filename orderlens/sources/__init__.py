"""Reading source tables, extracting deltas and writing tables and files."""
