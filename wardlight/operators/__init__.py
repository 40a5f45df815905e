"""DataFrame transformations, grouped by domain.

In each subpackage, `queries` runs the operators on a directory of Parquet tables, and `sql` holds
the equivalent DuckDB queries that the tests use as reference implementations.
"""
