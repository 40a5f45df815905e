"""The analytics stage: compute findings from the warehouse and save each as a table."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.frames import union_by_name
from wardlight.operators.population import findings
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.scratch import materialize, new_scratch_path, scratch_scope
from wardlight.schemas import Tables
from wardlight.sources import files
from wardlight.sources.tables import write_tables
from wardlight.sources.warehouse import Warehouse


class Finding(NamedTuple):
    """An operator and its input warehouse tables or views, in argument order."""

    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def of(self, warehouse: Warehouse) -> DataFrame:
        return self.operator(*map(warehouse.table, self.inputs))


CLINICAL_FINDINGS = {
    "condition_prevalence": Finding(
        findings.condition_prevalence, ("conditions", "patients")
    ),
    "encounter_volume_pivot": Finding(findings.encounter_volume_pivot, ("encounters",)),
    "labs_by_cohort": Finding(findings.labs_by_cohort, ("observations", "conditions")),
    "encounter_rate_by_condition": Finding(
        findings.encounter_rate_by_condition, ("conditions", "encounters")
    ),
    "demographic_breakdown": Finding(findings.demographic_breakdown, ("patients",)),
}
ANALYST_QUERIES = {
    "condition_prevalence": Finding(
        partial(findings.condition_prevalence, limit=None), ("conditions", "patients")
    ),
    "emergency_rate_by_year": Finding(findings.emergency_rate_by_year, ("encounters",)),
    "cohort_a1c_stats": Finding(
        findings.cohort_a1c_stats, ("observations", "v_diabetes_cohort")
    ),
    "high_utilizers": Finding(findings.high_utilizers, ("encounters", "patients")),
    "labs_per_encounter_class": Finding(
        findings.labs_per_encounter_class, ("encounters", "observations")
    ),
}
# The counts underlying the pivot, for every raw encounter class value.
VOLUME_DETAIL = {
    "encounter_volume_by_year": Finding(
        findings.encounter_volume_by_year, ("encounters",)
    )
}

_LABELS = 3


def write_findings(
    warehouse: Warehouse,
    findings_dir: str,
    wanted: Mapping[str, Finding] = CLINICAL_FINDINGS,
) -> dict[str, DataFrame]:
    """Overwrite one Parquet table per finding, with rows in report order, and return the tables."""
    results = parallel_map(
        warehouse.spark, lambda name: wanted[name].of(warehouse), wanted
    )
    return write_tables(results, findings_dir)


@scratch_scope()
def write_all_findings(
    warehouse: Warehouse, findings_dir: str, analyst_dir: str
) -> None:
    """Write the clinical and analyst reports, computing their shared prevalence and yearly volumes once."""
    all_findings = CLINICAL_FINDINGS | VOLUME_DETAIL | ANALYST_QUERIES
    derived = {
        "encounter_volume_pivot": findings.pivot_volumes,
        "emergency_rate_by_year": findings.emergency_rates,
    }

    def compute_finding(name: str) -> DataFrame:
        result_df = all_findings[name].of(warehouse)
        return (
            materialize(result_df)
            if name in ("condition_prevalence", *VOLUME_DETAIL)
            else result_df
        )

    results = parallel_map(
        warehouse.spark,
        compute_finding,
        [name for name in all_findings if name not in derived],
    )
    results |= {
        name: derive(results["encounter_volume_by_year"])
        for name, derive in derived.items()
    }
    top_conditions = {
        "condition_prevalence": findings.get_top_conditions(
            results["condition_prevalence"]
        )
    }
    reports = {
        findings_dir: {
            name: results[name] for name in CLINICAL_FINDINGS | VOLUME_DETAIL
        }
        | top_conditions,
        analyst_dir: {name: results[name] for name in ANALYST_QUERIES},
    }
    parallel_map(
        warehouse.spark,
        lambda report_dir: write_tables(reports[report_dir], report_dir),
        reports,
    )


def _unpivot_finding(name: str, df: DataFrame) -> DataFrame:
    label_exprs = [f"`{column}`" for column, dtype in df.dtypes if dtype == "string"]
    label_exprs += ["string(NULL)"] * (_LABELS - len(label_exprs))
    measure_exprs = [
        (
            f"struct('{column}' AS measure, bigint(NULL) AS n, `{column}` AS figure)"
            if dtype == "double"
            else f"struct('{column}' AS measure, bigint(`{column}`) AS n, double(NULL) AS figure)"
        )
        for column, dtype in df.dtypes
        if dtype != "string"
    ]
    return df.selectExpr(
        f"'{name}' AS report",
        *[
            f"{label} AS label_{index}"
            for index, label in enumerate(label_exprs, start=1)
        ],
        f"inline(array({', '.join(measure_exprs)}))",
    )


def unpivot_findings(results: Tables) -> DataFrame:
    """Unpivot findings with different schemas into one long-format table with a row per numeric cell.

    String columns become labels. Counts go in `n` and other numeric values in `figure`.
    """
    return union_by_name(_unpivot_finding(name, df) for name, df in results.items())


def report_findings(
    spark: SparkSession,
    warehouse_dir: str,
    findings_dir: str,
    wanted: Mapping[str, Finding] = CLINICAL_FINDINGS,
    database: str | None = None,
) -> DataFrame:
    """Run only the analytics stage against a loaded warehouse and return the unpivoted findings."""
    warehouse = Warehouse.open(spark, warehouse_dir, database)
    return unpivot_findings(write_findings(warehouse, findings_dir, wanted))


def _link_and_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    wanted: Mapping[str, Finding],
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "findings")
    warehouse = Warehouse(spark, files.join(output_dir, "warehouse"))
    warehouse.link(tables_dir)
    return unpivot_findings(
        write_findings(warehouse, files.join(output_dir, "findings"), wanted)
    )


def clinical_findings_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a directory of flat tables in a warehouse and report the five standard findings."""
    return _link_and_report(spark, tables_dir, output_dir, CLINICAL_FINDINGS)


def warehouse_sql_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a directory of flat tables in a warehouse and run the five analyst queries."""
    return _link_and_report(spark, tables_dir, output_dir, ANALYST_QUERIES)
