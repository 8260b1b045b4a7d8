"""DataFrame operators: lazy functions of DataFrames."""
