"""End-to-end batch pipeline: bundle files to flat tables, quality report, warehouse and findings.

Stages exchange data only through persisted output, and a journal records the completed stages,
so an interrupted run can resume in another session.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.quality.checks import DEFAULT_RULES
from wardlight.operators.quality.rules import QualityRules
from wardlight.plans.findings import write_all_findings
from wardlight.plans.parse import parse_bundle_files, parse_exported_files
from wardlight.plans.quality import quality_report
from wardlight.schemas import TABLE_NAMES
from wardlight.sources import files
from wardlight.sources.bundles import compute_fingerprint
from wardlight.sources.tables import read_tables
from wardlight.sources.warehouse import ProgressCallback, Warehouse

_log = logging.getLogger(__name__)


def _log_step(step: str) -> None:
    _log.info("Starting %s", step)


@dataclass(frozen=True)
class BatchOutput:
    """Output directories of a batch run."""

    spark: SparkSession
    root: str
    database: str | None = None

    def folder(self, name: str) -> str:
        """Return the path of an output: tables, quality, warehouse, findings or analyst_queries."""
        return files.join(self.root, name)

    def warehouse(self) -> Warehouse:
        """Open the loaded warehouse for SQL queries."""
        return Warehouse.open(self.spark, self.folder("warehouse"), self.database)

    def table(self, folder: str, name: str) -> DataFrame:
        """Read an output table, such as `("findings", "labs_by_cohort")`."""
        return read_tables(self.spark, self.folder(folder), [name])[name]


def run_batch(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    documents: bool = False,
    resume: bool = False,
    strict: bool = False,
    rules: QualityRules = DEFAULT_RULES,
    database: str | None = None,
    buckets: int | None = None,
    progress: ProgressCallback = _log_step,
) -> BatchOutput:
    """Parse, validate, load and analyse the NDJSON bundles at `source`, overwriting previous output.

    With `documents`, each file is one exported bundle, which may span multiple lines.
    Failed quality checks do not block the load. With `resume`, stages already completed for the
    same files and options are skipped. `progress` is called with each step's name as it starts.
    """
    output = BatchOutput(spark, str(output_dir), database)
    tables_dir = output.folder("tables")

    def run_load_stage() -> None:
        tables = read_tables(spark, tables_dir, TABLE_NAMES)
        warehouse = Warehouse(spark, output.folder("warehouse"), database)
        warehouse.replace(tables, buckets, lambda name: progress(f"load {name}"))

    def run_findings_stage() -> None:
        write_all_findings(
            output.warehouse(),
            output.folder("findings"),
            output.folder("analyst_queries"),
        )

    parse = parse_exported_files if documents else parse_bundle_files
    stages = {
        "parse": lambda: parse(spark, source, tables_dir, strict),
        "quality": lambda: quality_report(
            spark, tables_dir, output.folder("quality"), rules
        ),
        "load": run_load_stage,
        "findings": run_findings_stage,
    }

    journal_path = output.folder("_journal.json")
    run_key = {
        "files": compute_fingerprint(spark, source, documents),
        "options": repr((documents, strict, rules, buckets)),
    }
    saved_state = files.read_json(spark, journal_path) if resume else None
    completed_stages = (
        saved_state["finished"] if saved_state and saved_state["run"] == run_key else []
    )
    files.write_json(
        spark, journal_path, {"run": run_key, "finished": completed_stages}
    )
    for name, run_stage in stages.items():
        if name not in completed_stages:
            progress(name)
            run_stage()
            completed_stages.append(name)
            files.write_json(
                spark, journal_path, {"run": run_key, "finished": completed_stages}
            )
    return output
