"""DataFrame operators: each takes typed source DataFrames and returns a lazy plan."""
