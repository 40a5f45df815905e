"""Propose patient matches for orphaned rows and validate deliveries before loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from wardlight.functions.frames import union_by_name
from wardlight.functions.numbers import rounded_percent
from wardlight.operators.ingest.decode import is_blank
from wardlight.operators.ingest.flatten import split_into_tables, flatten_with_rejects
from wardlight.operators.quality.checks import DEFAULT_RULES, run_checks
from wardlight.operators.quality.rules import FAIL, PASS, WARN, QualityRules
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import find_hot_keys, skew_join
from wardlight.schemas import CHILD_TABLES, OBSERVATIONS, Tables

_URN_PREFIX_PATTERN = "^urn:uuid:"
_GATED_SECTIONS = ("completeness", "referential_integrity", "value_ranges")


def orphan_repair_proposals(tables: Tables) -> DataFrame:
    """Return each orphaned child row with its most likely patient match.

    `basis` is 'id_spelling' if the ID matches a known patient after trimming, lowercasing and
    stripping any `urn:uuid:` prefix. It falls back to 'encounter' if the row is a lab result whose
    encounter has exactly one known patient. Otherwise it is 'none' and no patient is proposed.
    """
    patient_ids_df = tables["patients"].select("patient_id").distinct()
    child_records_df = union_by_name(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS record_id",
            "patient_id",
            "encounter_id" if table == OBSERVATIONS else "string(NULL) AS encounter_id",
        )
        for table in CHILD_TABLES
    )
    normalized_id = regexp_replace(lower(trim("patient_id")), _URN_PREFIX_PATTERN, "")
    orphans_df = materialize(
        skew_join(
            child_records_df, patient_ids_df, ["patient_id"], "left_anti"
        ).withColumn("respelled", normalized_id)
    )
    encounters_df = tables["encounters"].select("encounter_id", "patient_id")
    encounter_lookup_df = (
        skew_join(encounters_df, patient_ids_df, ["patient_id"], "left_semi")
        .groupBy("encounter_id")
        .agg(
            expr(
                "if(min(patient_id) = max(patient_id), min(patient_id), NULL) AS by_visit"
            )
        )
    )
    id_lookup_df = patient_ids_df.selectExpr(
        "patient_id AS respelled", "patient_id AS by_id"
    )
    match_basis = (
        when(col("by_id").isNotNull(), "id_spelling")
        .when(col("by_visit").isNotNull(), "encounter")
        .otherwise("none")
    )
    hot_encounters = find_hot_keys(orphans_df, ["encounter_id"])
    id_proposals_df = skew_join(orphans_df, id_lookup_df, ["respelled"])
    return skew_join(
        id_proposals_df, encounter_lookup_df, ["encounter_id"], hot=hot_encounters
    ).select(
        "table_name",
        "record_id",
        "patient_id",
        coalesce("by_id", "by_visit").alias("proposed_patient_id"),
        match_basis.alias("basis"),
    )


def _grade_unusable_input(
    lines: DataFrame, records: DataFrame, rules: QualityRules
) -> DataFrame:
    """Check the rates of malformed lines and missing resource IDs; report FAIL if no resource is usable."""
    totals_df = union_by_name(
        [records, lines.filter(~is_blank()).select(lit(True).alias("is_line"))]
    ).selectExpr(
        "count(is_line) AS lines",
        "count(malformed) AS malformed",
        "count(table_name) AS resources",
        "count_if(table_name IS NOT NULL AND record_id IS NULL) AS unnamed",
    )
    metrics_df = totals_df.selectExpr(
        "stack(3, 'malformed_lines', lines, malformed, 'resources_without_id', resources, unnamed,"
        " 'usable_resources', resources - unnamed, NULL) AS (subject, n_rows, n_bad)"
    )
    n_rows = greatest("n_rows", lit(1))
    n_bad = col("n_bad")
    non_empty_status = when(col("n_rows") > 0, PASS).otherwise(FAIL)
    return metrics_df.withColumns(
        {
            "section": lit("delivery"),
            "table_name": lit("bundle_lines"),
            "pct": rounded_percent(n_bad, n_rows, 2),
            "status": when(n_bad.isNull(), non_empty_status).otherwise(
                rules.unusable_input.status(n_bad * 100 / n_rows)
            ),
        }
    )


def delivery_quality_gate(
    stored_tables: Tables, lines: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compare check results for a delivery and the stored tables, flagging regressions in `worse`.

    `decision` is the same in every row: 'hold' if the delivery fails a check that the stored tables
    do not fail, otherwise 'load'. Delivered rows may reference stored patients. Duplicate keys are
    not checked because revisions reuse the same ID.
    """
    records_df = materialize(
        flatten_with_rejects(lines.select("payload")), partition_by="table_name"
    )
    delivered_tables = split_into_tables(records_df)
    all_patients_df = union_by_name(
        [delivered_tables["patients"], stored_tables["patients"]]
    )
    delivery_checks_df = union_by_name(
        [
            _grade_unusable_input(lines, records_df, rules),
            run_checks(delivered_tables, rules, ["completeness", "value_ranges"]),
            run_checks(
                delivered_tables | {"patients": all_patients_df},
                rules,
                ["referential_integrity"],
            ),
        ]
    )
    # A struct join key is null-safe, so checks with a null subject still match.
    join_key_expr = "struct(section, table_name, subject) AS check"
    baseline_checks_df = run_checks(stored_tables, rules, _GATED_SECTIONS).selectExpr(
        join_key_expr, "pct AS stored_pct", "status AS stored_status"
    )
    severity_order = lit([PASS, WARN, FAIL])
    baseline_status = coalesce("stored_status", lit(PASS))
    is_worse = array_position(severity_order, col("status")) > array_position(
        severity_order, baseline_status
    )
    comparison_df = materialize(
        delivery_checks_df.selectExpr(join_key_expr, "n_rows", "pct", "status")
        .join(baseline_checks_df, "check", "left")
        .select("check.*", "n_rows", "pct", "status", "stored_pct", "stored_status")
        .withColumn("worse", is_worse)
    )
    has_new_failure = comparison_df.agg(
        bool_or(col("worse") & (col("status") == FAIL))
    ).scalar()
    return comparison_df.withColumn(
        "decision", when(has_new_failure, "hold").otherwise("load")
    )
