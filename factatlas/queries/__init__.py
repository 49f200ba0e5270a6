"""Named queries over a directory of Parquet tables.

Each takes ``(spark, tables)``, where ``tables`` is the directory, and returns a flat DataFrame.
The matching ``*_sql`` modules provide DuckDB SQL reference implementations for the tests.
"""
