"""Graded data quality checks: completeness, referential integrity, value ranges and duplicate keys.

Each section registers its checks and contributes partial counts of total and invalid rows. One small
aggregation sums the counts and assigns a status, so the whole report runs as a single query. A check
whose table or column is missing gets the status MISSING_COLUMN.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

from wardlight.functions.frames import literal_structs, alias_columns, union_by_name
from wardlight.functions.numbers import nan_to_null, rounded_percent
from wardlight.functions.text import contains_ignore_case
from wardlight.operators.quality.rules import (
    FAIL,
    MISSING_COLUMN,
    PASS,
    WARN,
    QualityRules,
)
from wardlight.schemas import Tables

DEFAULT_RULES = QualityRules()
SUMMARY_SECTIONS = ("referential_integrity", "value_ranges", "duplicate_keys")


@dataclass
class _TableScan:
    """A single table scan shared by the row count, completeness and value range checks."""

    rows: DataFrame
    groups: list[Column] = field(default_factory=list)
    figures: dict[str, Column] = field(default_factory=dict)
    counts: list[tuple[int, str, str]] = field(default_factory=list)


class _CheckCollector:
    """Collects a run's checks, indexed by ID, and the DataFrames holding their partial counts."""

    _LABELS = "section: string, table_name: string, subject: string, detail: string, measurable: boolean"

    def __init__(self, tables: Tables) -> None:
        self.scans = {name: _TableScan(df) for name, df in tables.items()}
        self._spark = next(iter(tables.values())).sparkSession
        self._checks: list[tuple] = []
        self._parts: list[DataFrame] = []

    def declare(
        self,
        section: str,
        table: str,
        subject: str | None = None,
        detail: str | None = None,
        measurable: bool = True,
    ) -> int:
        self._checks.append((section, table, subject, detail, measurable))
        return len(self._checks) - 1

    def count(self, df: DataFrame, *count_exprs: tuple[int | str, str, str]) -> None:
        """Add partial counts from each row, given SQL triples of (check ID, total rows, invalid rows)."""
        structs = [
            f"struct({check_id}, bigint({n_rows}), bigint({n_bad}))"
            for check_id, n_rows, n_bad in count_exprs
        ]
        self._parts.append(
            df.selectExpr(
                f"inline(array({', '.join(structs)})) AS (number, n_rows, n_bad)"
            )
        )

    def totals(self) -> DataFrame:
        for scan in self.scans.values():
            if scan.counts:
                self.count(
                    scan.rows.groupBy(*scan.groups).agg(
                        *alias_columns(n=F.count("*"), **scan.figures)
                    ),
                    *scan.counts,
                )
        check_ids = self._spark.range(len(self._checks), numPartitions=1)
        return (
            union_by_name(
                [
                    check_ids.selectExpr(
                        "int(id) AS number", "0L AS n_rows", "0L AS n_bad"
                    ),
                    *self._parts,
                ]
            )
            .groupBy("number")
            .agg(*alias_columns(n_rows=F.sum("n_rows"), n_bad=F.sum("n_bad")))
            .withColumn(
                "labels", literal_structs(self._checks, self._LABELS)[col("number")]
            )
            .selectExpr(
                "labels.*",
                "if(labels.measurable, n_rows, nullifzero(n_rows)) AS n_rows",
                "if(labels.measurable AND labels.section != 'row_counts', n_bad, NULL) AS n_bad",
            )
            .filter("section != 'value_ranges' OR n_rows > 0")
        )


def _has_column(tables: Tables, table: str, column: str) -> bool:
    return table in tables and column in tables[table].columns


def _count_keys(key_columns: Iterable[tuple[int, DataFrame, str]]) -> DataFrame:
    """Count rows per check ID (`number`) and `key` across several key columns in a single shuffle."""
    keys = union_by_name(
        df.selectExpr(f"{check_id} AS number", f"string(`{key}`) AS key")
        for check_id, df, key in key_columns
    )
    return keys.groupBy("number", "key").count()


def _count_rows(tables: Tables, rules: QualityRules, tally: _CheckCollector) -> None:
    for name, scan in tally.scans.items():
        scan.counts.append((tally.declare("row_counts", name), "n", "0"))


def _count_missing(tables: Tables, rules: QualityRules, tally: _CheckCollector) -> None:
    for name, required in rules.required_columns.items():
        dtypes = dict(tables[name].dtypes) if name in tables else {}
        for column in required:
            check_id = tally.declare(
                "completeness", name, column, measurable=column in dtypes
            )
            if column in dtypes:
                value = (
                    nan_to_null(column)
                    if dtypes[column] in ("double", "float")
                    else column
                )
                tally.scans[name].figures[f"filled{check_id}"] = F.count(value)
                tally.scans[name].counts.append(
                    (check_id, "n", f"n - filled{check_id}")
                )


def _count_orphans(tables: Tables, rules: QualityRules, tally: _CheckCollector) -> None:
    children_by_parent = defaultdict(list)
    for table, column, parent, optional in rules.foreign_keys:
        subject = None if column == "patient_id" else column
        column_exists = _has_column(tables, table, column)
        check_id = tally.declare(
            "referential_integrity", table, subject, measurable=column_exists
        )
        if column_exists:
            children_by_parent[column, parent, optional].append(
                (check_id, tables[table], column)
            )
    for (column, parent, optional), key_columns in children_by_parent.items():
        # Pre-aggregate to one row per table and key so that hot keys cannot skew the join.
        key_counts = _count_keys(key_columns)
        orphan_predicate = "key IS NOT NULL" if optional else "true"
        if _has_column(tables, parent, column):
            parent_keys = (
                tables[parent]
                .selectExpr(f"string(`{column}`) AS parent_key", "true AS known")
                .distinct()
            )
            key_counts = key_counts.join(
                parent_keys, expr("key <=> parent_key"), "left"
            )
            orphan_predicate += " AND known IS NULL"
        tally.count(
            key_counts, ("number", "count", f"if({orphan_predicate}, count, 0)")
        )


def _count_out_of_range(
    tables: Tables, rules: QualityRules, tally: _CheckCollector
) -> None:
    if not rules.lab_ranges or not _has_column(tables, "observations", "lab_display"):
        return
    has_values = _has_column(tables, "observations", "value")
    value = nan_to_null(
        expr(f"try_cast({'value' if has_values else 'NULL'} AS double)")
    )
    # Evaluate every range for every label so that rules are matched once per label, not per row.
    scan = tally.scans["observations"]
    label = col("lab_display").cast("string")
    scan.groups.append(col("lab_display"))
    for lab in rules.lab_ranges:
        check_id = tally.declare(
            "value_ranges",
            "observations",
            lab.label,
            f"{lab.low}–{lab.high}",
            has_values,
        )
        matches_label = (
            label == lab.label
            if rules.exact_labels
            else contains_ignore_case("lab_display", lab.label, ascii_only=False)
        )
        scan.figures |= {
            f"outside{check_id}": count_if(~value.between(lab.low, lab.high)),
            f"applies{check_id}": matches_label,
        }
        scan.counts.append(
            (
                check_id,
                f"if(applies{check_id}, n, 0)",
                f"if(applies{check_id}, outside{check_id}, 0)",
            )
        )


def _count_duplicates(
    tables: Tables, rules: QualityRules, tally: _CheckCollector
) -> None:
    key_columns = []
    for name, key in rules.primary_keys.items():
        column_exists = _has_column(tables, name, key)
        check_id = tally.declare("duplicate_keys", name, measurable=column_exists)
        if column_exists:
            key_columns.append((check_id, tables[name], key))
    if key_columns:
        tally.count(_count_keys(key_columns), ("number", "count", "count - 1"))


_COUNTERS = {
    "row_counts": _count_rows,
    "completeness": _count_missing,
    "referential_integrity": _count_orphans,
    "value_ranges": _count_out_of_range,
    "duplicate_keys": _count_duplicates,
}
SECTIONS = tuple(_COUNTERS)


def run_checks(
    tables: Tables,
    rules: QualityRules = DEFAULT_RULES,
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Return one row per check: section, table_name, subject, n_rows, n_bad, pct, status and detail."""
    if not tables:
        raise ValueError("There are no tables to check.")
    collector = _CheckCollector(tables)
    for section in sections:
        _COUNTERS[section](tables, rules, collector)
    return _grade_checks(collector.totals(), rules)


def _grade_checks(checks: DataFrame, rules: QualityRules) -> DataFrame:
    section, n_bad = col("section"), col("n_bad")
    n_rows = greatest("n_rows", lit(1))
    grading_pct = n_bad * 100 / n_rows if rules.grade_unrounded else col("pct")
    status = (
        when(section == "row_counts", None)
        .when(n_bad.isNull(), MISSING_COLUMN)
        .when(section == "completeness", rules.missing_values.status(grading_pct))
        .when(section == "referential_integrity", rules.orphans.status(grading_pct))
        .when(section == "value_ranges", rules.out_of_range.status(grading_pct))
        .when(n_bad == 0, PASS)
        .otherwise(FAIL)
    )
    rounded_pct = when(section != "duplicate_keys", rounded_percent(n_bad, n_rows, 2))
    return checks.withColumn("pct", rounded_pct).select(
        "section",
        "table_name",
        "subject",
        "n_rows",
        "n_bad",
        "pct",
        status.alias("status"),
        "detail",
    )


# Column aliases for each section's metrics, used in both the section's own result and the report.
SECTION_METRICS = {
    "completeness": {"n_bad": "null_count", "pct": "null_pct", "status": "status"},
    "referential_integrity": {
        "n_bad": "orphan_records",
        "pct": "orphan_pct",
        "status": "status",
    },
    "value_ranges": {
        "detail": "expected_range",
        "n_rows": "n_checked",
        "n_bad": "out_of_range",
        "pct": "oor_pct",
        "status": "status",
    },
    "duplicate_keys": {"n_bad": "duplicate_ids", "status": "status"},
}


def _run_section(
    tables: Tables, rules: QualityRules, section: str, *label_exprs: str
) -> DataFrame:
    metric_exprs = [
        f"{column} AS {alias}" for column, alias in SECTION_METRICS[section].items()
    ]
    return run_checks(tables, rules, [section]).selectExpr(*label_exprs, *metric_exprs)


def row_counts(tables: Tables) -> DataFrame:
    """Count the rows in each table."""
    return run_checks(tables, sections=["row_counts"]).selectExpr(
        "table_name", "n_rows AS row_count"
    )


def completeness(tables: Tables, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Grade each required column by its null or NaN rate. Empty strings do not count as missing."""
    return _run_section(
        tables, rules, "completeness", "table_name", "subject AS column_name"
    )


def referential_integrity(
    tables: Tables, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Grade each foreign key by its percentage of orphaned rows.

    A `patient_id` foreign key is reported under its table name, and any other as `table.column`.
    """
    label_expr = "concat_ws('.', table_name, subject) AS table_name"
    return _run_section(tables, rules, "referential_integrity", label_expr)


def value_ranges(tables: Tables, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Grade each lab rule by its percentage of out-of-range values, omitting rules that match no rows."""
    return _run_section(tables, rules, "value_ranges", "subject AS lab")


def duplicate_keys(tables: Tables, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Grade each table by its duplicate count (rows beyond the first per key). Null keys compare equal."""
    return _run_section(tables, rules, "duplicate_keys", "table_name")


def quality_summary(
    checks: DataFrame, sections: Sequence[str] = SUMMARY_SECTIONS
) -> DataFrame:
    """Count the `run_checks` results by status in a single row. Completeness is excluded by default."""
    status = col("status")
    return checks.filter(col("section").isin(*sections)).agg(
        *alias_columns(
            n_fail=count_if(status == FAIL),
            n_warn=count_if(status == WARN),
            n_pass=count_if(status == PASS),
        )
    )
