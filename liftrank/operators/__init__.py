"""Table operators: each takes and returns a DataFrame, with column names as parameters."""
