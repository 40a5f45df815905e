"""Data profiling metrics used to define and tune data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from wardlight.functions.frames import create_literal_df, alias_columns, union_by_name
from wardlight.functions.numbers import total
from wardlight.scaling.ordering import RunningTotal, ordered_window
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import find_hot_keys, skew_join
from wardlight.schemas import CLINICAL_TABLES, Table, Tables


def _unpivot_columns(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot a table to one row per cell, with the value in `text` or `number`."""
    cell_exprs = [
        (
            f"struct('{field.name}', string(NULL), nanvl({field.name}, NULL))"
            if isinstance(field.dataType, DoubleType)
            else f"struct('{field.name}', {field.name}, double(NULL))"
        )
        for field in table.schema
    ]
    cell_schema = "struct<column_name: string, text: string, number: double>"
    return df.select(
        lit(table.name).alias("table_name"),
        inline(array(*[expr(cell_expr).cast(cell_schema) for cell_expr in cell_exprs])),
    )


def column_profile(tables: Tables) -> DataFrame:
    """Compute each column's row, missing and exact distinct counts, plus its mode or min/max.

    Each table is scanned once. Pre-aggregating by value reduces a skewed value to a single row.
    """
    column_keys = ["table_name", "column_name"]
    value_counts_df = (
        union_by_name(
            _unpivot_columns(tables[table.name], table) for table in CLINICAL_TABLES
        )
        .groupBy(*column_keys, "text", "number")
        .count()
    )
    # Placeholder rows with no count keep the columns of empty tables in the result.
    schema_columns_df = create_literal_df(
        value_counts_df.sparkSession,
        [(table.name, name) for table in CLINICAL_TABLES for name in table.columns],
        "table_name: string, column_name: string",
    )
    count_col = col("count")
    is_text = col("text").isNotNull()
    has_value = is_text | col("number").isNotNull()
    most_frequent = F.min(when(is_text, struct((-count_col).alias("rank"), "text")))
    return (
        union_by_name([value_counts_df, schema_columns_df])
        .groupBy(*column_keys)
        .agg(
            *alias_columns(
                n_rows=total(count_col),
                n_missing=total(when(~has_value, count_col)),
                n_distinct=count_if(has_value),
                top_value=most_frequent["text"],
                top_count=-most_frequent["rank"],
                max_length=F.max(length("text")),
                min_value=F.min("number"),
                max_value=F.max("number"),
            )
        )
    )


def lab_distribution_drift(lab_feed: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each site's values and a lab's history.

    The difference between the two empirical CDFs peaks at or just below one of the site's values,
    so the historical CDF is computed once per lab and evaluated only at those values.
    """
    lab_keys = ["loinc_code", "unit"]
    site_lab_keys = ["source_site", "loinc_code", "unit"]
    value_keys = [*lab_keys, "value"]
    feed_df = (
        lab_feed.select("message_id", "source_site", *value_keys).dropna().distinct()
    )
    stored_df = observations.select(*value_keys).dropna()
    counts_df = materialize(
        union_by_name([feed_df, stored_df]).groupBy("source_site", *value_keys).count()
    )
    hot_labs = find_hot_keys(counts_df, lab_keys)
    is_feed = col("source_site").isNotNull()
    count_col = col("count")

    site_counts_df = counts_df.filter(is_feed)
    hot_sites = find_hot_keys(site_counts_df, site_lab_keys) if hot_labs else hot_labs
    site_cumulative_df = ordered_window(
        site_counts_df,
        site_lab_keys,
        ["value"],
        {"sent_upto": RunningTotal("count")},
        hot_sites,
    )
    stored_counts_df = counts_df.groupBy(*value_keys).agg(
        total(when(~is_feed, count_col)).alias("stored")
    )
    history_df = ordered_window(
        stored_counts_df,
        lab_keys,
        ["value"],
        {"stored_upto": RunningTotal("stored")},
        hot_labs,
    )
    sample_sizes_df = (
        site_counts_df.groupBy(*site_lab_keys)
        .agg(F.sum(count_col).alias("n_feed"))
        .join(
            counts_df.filter(~is_feed)
            .groupBy(*lab_keys)
            .agg(F.sum(count_col).alias("n_stored")),
            lab_keys,
        )
    )
    cdf_diff_at = expr("abs(sent_upto / n_feed - stored_upto / n_stored)")
    cdf_diff_below = expr(
        "abs((sent_upto - count) / n_feed - (stored_upto - stored) / n_stored)"
    )
    return (
        skew_join(
            site_cumulative_df.join(history_df, value_keys),
            sample_sizes_df,
            site_lab_keys,
            "inner",
            hot_sites,
        )
        .groupBy(*site_lab_keys, "n_feed", "n_stored")
        .agg(F.max(greatest(cdf_diff_at, cdf_diff_below)).alias("distance"))
    )
