"""Consecutive row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64


def with_row_number(
    df: DataFrame,
    group_column: str,
    order_columns: Sequence[str],
    result_column: str,
    num_buckets: Column,
) -> DataFrame:
    """Add or replace `result_column` with a zero-based row number per non-null `group_column` value.

    Each group is hashed on `order_columns` into `num_buckets` buckets. Buckets are sorted by those
    columns and numbered in parallel, each offset by the row count of the preceding buckets. The
    result does not depend on partitioning. `df` is read twice, so it should be materialized.
    """
    passthrough_columns = [column for column in df.columns if column != result_column]
    bucketed_df = df.select(
        col(group_column).alias("group"),
        pmod(xxhash64(*order_columns), num_buckets).alias("slice"),
        struct(*[col(f"`{column}`") for column in passthrough_columns]).alias("row"),
    )
    bucket_sizes_df = bucketed_df.groupBy("group", "slice").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("slice")
    ) - col("count")
    offsets_df = bucket_sizes_df.select("group", "slice", bucket_offset.alias("first"))
    bucket_window = Window.partitionBy("group", "slice").orderBy(
        *[col("row")[column] for column in order_columns]
    )
    row_number = col("first") + F.row_number().over(bucket_window) - 1
    return bucketed_df.join(offsets_df, ["group", "slice"]).select(
        "row.*", row_number.alias(result_column)
    )
