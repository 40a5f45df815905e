"""Update a loaded warehouse incrementally: merge bundles, apply the lab feed and refresh the summary.

Each delivery is reduced to its changes and materialized before being joined to existing data. Only existing
ids are scanned, and only files containing a replaced id are rewritten. Small change sets are broadcast
directly; for larger ones an id filter is broadcast instead, so unaffected rows are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wardlight.functions.frames import union_by_name
from wardlight.operators.ingest.flatten import (
    MALFORMED_LINES,
    flatten_with_rejects,
    malformed_lines,
    build_record_index,
    select_table_rows,
)
from wardlight.operators.ingest.history import DELIVERY_ORDER
from wardlight.operators.ingest.upserts import (
    MESSAGE_ORDER,
    compare_with_applied,
    get_latest_per_key,
)
from wardlight.plans.summary import SUMMARY_TABLES, append_bundles
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.scratch import materialize, new_scratch_path, scratch_scope
from wardlight.scaling.screening import sparse_join
from wardlight.schemas import CLINICAL_TABLES, OBSERVATIONS, Table
from wardlight.sources.bundles import compute_fingerprint
from wardlight.sources.tables import read_inputs, table_path, write_tables
from wardlight.sources.warehouse import (
    FILE_COLUMN,
    TablePatch,
    ProgressCallback,
    Warehouse,
)
from wardlight.vocabulary import WITHDRAWN

MERGE_LOG = "last_merge"
MERGED_VERSIONS = "merged_record_versions"
LAB_VERSIONS = "lab_result_versions"
# Tables derived from the clinical tables. A full reload invalidates them.
DERIVED_TABLES = (MERGE_LOG, MERGED_VERSIONS, LAB_VERSIONS, *SUMMARY_TABLES)


def _check_applied_versions(
    warehouse: Warehouse,
    version_table: str,
    latest: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> tuple[DataFrame, TablePatch]:
    """Return `latest` flagged by `compare_with_applied`, and a patch recording newer versions in `version_table`."""
    latest = materialize(latest)
    if version_table not in warehouse.table_names:
        return latest.selectExpr(
            "*", "true AS is_newer", "false AS is_older"
        ), TablePatch(latest.select(*keys, *order))
    applied = materialize(warehouse.find(version_table, latest.select(*keys)))
    flagged = materialize(compare_with_applied(latest, applied, keys, order))
    newer = flagged.filter("is_newer")
    return flagged, TablePatch(
        newer.select(*keys, *order),
        applied.join(newer, list(keys), "left_semi").select(*keys, FILE_COLUMN),
    )


def _build_upsert_patch(
    warehouse: Warehouse, table: Table, ids: DataFrame, replacements: DataFrame
) -> TablePatch:
    """Build a patch that removes all existing rows matching `ids` and inserts `replacements`."""
    existing = warehouse.find(table.name, ids.select(table.key)).select(
        table.key, FILE_COLUMN
    )
    return TablePatch(
        replacements.select(*table.columns), materialize(existing.distinct())
    )


@scratch_scope()
def merge_bundles(
    warehouse: Warehouse, lines: DataFrame, progress: ProgressCallback | None = None
) -> DataFrame:
    """Upsert bundle lines, replacing all existing rows for each table and id with the latest resource.

    Malformed lines and resources without an id are written to the rejects folder. Returns the
    `last_merge` table, which lists the selected line and outcome for each incoming record. Resources
    older than a previously merged version are marked `outdated`, so deliveries can arrive out of order.
    """
    records = materialize(flatten_with_rejects(lines))
    resources = records.filter("table_name IS NOT NULL").drop("malformed")
    rejects = {
        MALFORMED_LINES: malformed_lines(records, *lines.drop("payload").columns),
        "resources_without_id": resources.filter("record_id IS NULL"),
    }
    write_tables(rejects, warehouse.rejects_folder())
    keys = ["table_name", "record_id"]
    latest = get_latest_per_key(
        resources.filter("record_id IS NOT NULL"), keys, DELIVERY_ORDER
    )
    flagged, version_patch = _check_applied_versions(
        warehouse, MERGED_VERSIONS, latest, keys, DELIVERY_ORDER
    )

    def build_table_patch(table: Table) -> TablePatch:
        upserts = select_table_rows(flagged.filter("is_newer"), table)
        return _build_upsert_patch(warehouse, table, upserts, upserts)

    patches = parallel_map(warehouse.spark, build_table_patch, CLINICAL_TABLES)
    replaced = union_by_name(
        patch.removed.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS record_id",
            "true AS was_stored",
        )
        for table, patch in patches.items()
    )
    outcome = "CASE WHEN is_older THEN 'outdated' WHEN was_stored OR NOT is_newer THEN 'replaced' ELSE 'inserted' END"
    merge_log = sparse_join(flagged, replaced.distinct(), keys).selectExpr(
        *keys, f"{outcome} AS outcome", "line_id"
    )
    changes = {table.name: patch for table, patch in patches.items()} | {
        MERGED_VERSIONS: version_patch,
        MERGE_LOG: merge_log,
    }
    warehouse.update(changes, outdated=SUMMARY_TABLES, progress=progress)
    return warehouse.table(MERGE_LOG)


@scratch_scope()
def apply_lab_messages(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Apply new, corrected and withdrawn results, and return the updated observations table.

    The `lab_result_versions` table tracks the latest message for each result, including withdrawals,
    so batches can be replayed or arrive out of order. Messages without an id go to the rejects folder.
    """
    rejects = {"messages_without_id": feed.filter("observation_id IS NULL")}
    write_tables(rejects, warehouse.rejects_folder())
    keys = [OBSERVATIONS.key]
    messages = feed.filter("observation_id IS NOT NULL").select(
        *OBSERVATIONS.columns, *MESSAGE_ORDER
    )
    latest = get_latest_per_key(messages, keys, MESSAGE_ORDER)
    flagged, version_patch = _check_applied_versions(
        warehouse, LAB_VERSIONS, latest, keys, MESSAGE_ORDER
    )
    changes = flagged.filter("is_newer")
    patch = _build_upsert_patch(
        warehouse,
        OBSERVATIONS,
        changes,
        changes.filter(~col("status").eqNullSafe(WITHDRAWN)),
    )
    warehouse.update(
        {OBSERVATIONS.name: patch, LAB_VERSIONS: version_patch}, outdated=SUMMARY_TABLES
    )
    return warehouse.table(OBSERVATIONS.name)


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse, initializing it from the flat tables in `data_dir` on first use."""
    warehouse = Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))
    if warehouse.table_names:
        return Warehouse.open(spark, warehouse.folder)
    warehouse.link(data_dir)
    return warehouse


def merge_bundles_into_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge `bundle_lines` from `data_dir` and return every row of the merged tables with its outcome."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir)
    merge_log = merge_bundles(warehouse, *read_inputs(spark, data_dir, "bundle_lines"))
    detail_columns = ("postal_code", "clinical_status", "status")
    records = build_record_index(warehouse.clinical_tables(), *detail_columns).select(
        "table_name",
        "record_id",
        "patient_id",
        coalesce(*detail_columns).alias("detail"),
    )
    applied = merge_log.filter("outcome != 'outdated'")
    return sparse_join(records, applied, ["table_name", "record_id"]).fillna(
        {"outcome": "kept"}
    )


def apply_lab_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply `lab_feed` from `data_dir` to the warehouse and return the updated observations."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir)
    return apply_lab_messages(warehouse, *read_inputs(spark, data_dir, "lab_feed"))


def refresh_patient_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append `bundle_lines` from `data_dir` and return the refreshed per-patient summary.

    The delivery is identified by a fingerprint of its files, so the append is idempotent.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir)
    delivery = compute_fingerprint(spark, table_path(data_dir, "bundle_lines"))
    return append_bundles(
        warehouse, *read_inputs(spark, data_dir, "bundle_lines"), delivery
    )
