"""Compare two warehouse versions to audit a load or propagate its changes downstream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from wardlight.functions.frames import union_by_name
from wardlight.plans.updates import (
    apply_lab_messages,
    merge_bundles,
    get_or_create_warehouse,
)
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.scratch import materialize, new_scratch_path, scratch_scope
from wardlight.scaling.screening import KeyFilter, key_hash
from wardlight.scaling.skew import find_hot_keys, aggregate_per_key
from wardlight.schemas import CLINICAL_TABLES, Table
from wardlight.sources.tables import read_inputs, write_tables
from wardlight.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("n_old", "n_new")


def _union_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.selectExpr("*", "1 AS n_old", "0 AS n_new").unionByName(
        new_df.selectExpr("*", "0 AS n_old", "1 AS n_new")
    )


def _sum_version_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _row_hash(table: Table) -> Column:
    """Return the first 128 bits of a row's SHA-256. Length prefixes keep the serialized row unambiguous."""
    values = [col(name).cast("string") for name in table.columns]
    lengths = [
        coalesce(octet_length(value), lit(-1)).cast("string") for value in values
    ]
    return unhex(substring(sha2(concat_ws(",", *lengths, *values), 256), 1, 32)).alias(
        "digest"
    )


def find_changed_records(
    old_df: DataFrame, new_df: DataFrame, table: Table
) -> DataFrame:
    """Return the `key_hash` of each distinct row whose count differs between versions. Only digests are shuffled."""
    digests = _union_versions(old_df, new_df).select(
        key_hash([table.key]), _row_hash(table), expr("n_new - n_old AS surplus")
    )
    count_diffs = digests.groupBy(digests.drop("surplus").columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return count_diffs.filter("surplus != 0").drop("digest", "surplus")


def build_change_log(
    old_df: DataFrame, new_df: DataFrame, table: Table, changed_hashes: DataFrame
) -> DataFrame:
    """Return the distinct rows of each changed record, with their counts in the old and new versions.

    Full rows are compared, including duplicate counts, for ids that may match `changed_hashes`.
    """
    keys = [table.key]
    counts_differ = col("n_old") != col("n_new")
    candidates, _ = KeyFilter.of(changed_hashes).split(
        _union_versions(old_df, new_df), keys
    )
    hot_keys = find_hot_keys(candidates, keys)
    unskewed_counts = _sum_version_counts(
        candidates.filter(~hot_keys.include(keys)).repartition(*keys), *table.columns
    )
    change_log = (
        unskewed_counts.withColumn(
            "listed", bool_or(counts_differ).over(Window.partitionBy(keys))
        )
        .filter("listed")
        .drop("listed")
    )
    if not hot_keys:
        return change_log
    # The struct makes the join null-safe. Hot ids are few at any data size, so they are safe to broadcast.
    skewed_counts = _sum_version_counts(
        candidates.filter(hot_keys.include(keys)), *table.columns
    ).withColumn("record", struct(*keys))
    changed_hot_ids = broadcast(
        skewed_counts.filter(counts_differ).select("record").distinct()
    )
    return change_log.unionByName(
        skewed_counts.join(changed_hot_ids, "record").drop("record")
    )


def summarize_changes(change_log: DataFrame, table: Table) -> DataFrame:
    """Summarize stored `build_change_log` output as one row per record, listing columns whose value sets differ."""
    keys = [table.key]
    maybe_existing, added = KeyFilter.of(
        change_log.filter("n_old > 0").select(key_hash(keys))
    ).split(change_log, keys)
    additions = _sum_version_counts(added, *keys).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS record_id",
        "'added' AS change",
        *_COUNT_COLUMNS,
    )
    return union_by_name(
        [
            aggregate_per_key(
                maybe_existing, keys, lambda df: _compare_cells(df, table)
            ),
            additions,
        ]
    )


def _compare_cells(change_log: DataFrame, table: Table) -> DataFrame:
    string_values = array(*[col(name).cast("string") for name in table.columns])
    cells = change_log.select(
        col(table.key).alias("record_id"),
        posexplode(string_values).alias("place", "cell"),
        *_COUNT_COLUMNS,
    )
    row_counts = [
        expr(f"sum({name}) FILTER (WHERE place = 0) AS {name}")
        for name in _COUNT_COLUMNS
    ]
    changed_positions = collect_set(when(least(*_COUNT_COLUMNS) == 0, col("place")))
    changed_columns = array_join(
        transform(sort_array("places"), lambda pos: lit(table.columns)[pos]), ","
    )
    return (
        _sum_version_counts(cells, "record_id", "place", "cell")
        .groupBy("record_id")
        .agg(*row_counts, changed_positions.alias("places"))
        .select(
            lit(table.name).alias("table_name"),
            "record_id",
            expr(
                "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change"
            ),
            *_COUNT_COLUMNS,
            when(least(*_COUNT_COLUMNS) > 0, changed_columns).alias("changed_columns"),
        )
    )


def compare_releases(
    spark: SparkSession,
    warehouse_dir: str,
    old_release: int,
    new_release: int,
    output_dir: str,
) -> DataFrame:
    """Return the records added, removed or changed between two releases, and write their rows to a change log.

    Only files unique to either release are compared. The change log has one table per clinical
    table, with `n_old` and `n_new` counts on each row. The warehouse is not modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    releases = (old_release, new_release)

    def diff_table(table: Table) -> DataFrame:
        deltas = [
            warehouse.table_at(table.name, release, unlike=other)
            for release, other in (releases, releases[::-1])
        ]
        snapshots = [warehouse.table_at(table.name, release) for release in releases]
        return build_change_log(
            *snapshots, table, materialize(find_changed_records(*deltas, table))
        )

    with scratch_scope():
        change_logs = parallel_map(spark, diff_table, CLINICAL_TABLES)
        stored_logs = write_tables(
            {table.name: change_log for table, change_log in change_logs.items()},
            output_dir,
        )
    return union_by_name(
        summarize_changes(stored_logs[table.name], table) for table in CLINICAL_TABLES
    )


def compare_warehouse_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the bundles and apply the lab feed from `data_dir`, then return the resulting changes."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir)
    old_release, (lines, feed) = warehouse.release, read_inputs(
        spark, data_dir, "bundle_lines", "lab_feed"
    )
    merge_bundles(warehouse, lines)
    apply_lab_messages(warehouse, feed)
    output_dir = output_dir or new_scratch_path(spark, "changes")
    return compare_releases(
        spark, warehouse.folder, old_release, warehouse.release, output_dir
    )
