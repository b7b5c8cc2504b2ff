"""Column expressions for parsing, formatting and date arithmetic. None uses a Python UDF."""
