"""Jobs: read a folder of source tables, run operators, write outputs."""
