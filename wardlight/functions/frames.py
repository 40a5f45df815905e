"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sql_literal(value: object) -> str:
    """Format a value as a SQL literal. Lists become arrays and tuples become structs."""
    if isinstance(value, list | tuple):
        return f"{'array' if isinstance(value, list) else 'struct'}({', '.join(map(sql_literal, value))})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else repr(value)


def literal_structs(rows: Sequence[tuple], schema: str) -> Column:
    """Build a literal array of structs in a single JVM call rather than one per value."""
    return expr(f"CAST({sql_literal(list(rows))} AS array<struct<{schema}>>)")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_structs(rows, schema)))
