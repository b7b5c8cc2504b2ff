"""Predefined jobs over a directory of crawl tables.

Every query takes a SparkSession and that directory, and returns a DataFrame. Any files and tables
it writes go to a new directory in shared scratch storage; to choose the output path, call the
underlying job directly. Each companion `*_sql.py` module holds the equivalent DuckDB SQL, which
the tests use as a reference.
"""
