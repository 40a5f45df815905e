"""Run a job or query from the command line: `python -m wardlight --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlight.models import queries as model_queries
from wardlight.models import scoring
from wardlight.operators.ingest import queries as ingest_queries
from wardlight.operators.longitudinal import queries as longitudinal_queries
from wardlight.operators.population import queries as population_queries
from wardlight.operators.quality import queries as quality_queries
from wardlight.plans import (
    batch,
    exports,
    findings,
    load,
    parse,
    quality,
    scripts,
    star,
    updates,
    versions,
)
from wardlight.session import build_session
from wardlight.sources.tables import read_inputs, write_tables
from wardlight.streaming import bundles, labs
from wardlight.streaming.job import StreamJob, read_stream

_MAX_DISPLAY_ROWS = 40

# Maps each command to its job function and the parameters exposed on the CLI.
_JOBS = {
    "run": (
        batch.run_batch,
        "source output_dir --documents --resume --strict --database --buckets",
    ),
    "synthesize": (exports.synthesize_bundles, "n_patients output_dir --seed"),
    "validate": (parse.validate_bundle_lines, "data_dir output_dir"),
    "parse": (parse.parse_bundle_files, "source tables_dir --strict"),
    "parse-documents": (parse.parse_exported_files, "source tables_dir --strict"),
    "quality": (quality.quality_report, "tables_dir report_dir"),
    "load": (load.load_warehouse, "tables_dir warehouse_dir --database --buckets"),
    "load-checked": (
        load.load_with_declared_keys,
        "tables_dir warehouse_dir --database",
    ),
    "load-all": (
        load.load_every_table,
        "tables_dir warehouse_dir report_dir --database",
    ),
    "findings": (findings.report_findings, "warehouse_dir findings_dir --database"),
    "sql": (load.query_tables, "tables_dir query"),
    "script": (scripts.run_script, "warehouse_dir script --database"),
    "merge": (updates.merge_bundles_into_warehouse, "data_dir warehouse_dir"),
    "append": (updates.refresh_patient_summary, "data_dir warehouse_dir"),
    "apply-labs": (updates.apply_lab_feed, "data_dir warehouse_dir"),
    "compare": (
        versions.compare_releases,
        "warehouse_dir old_release new_release output_dir",
    ),
    "publish": (star.publish_warehouse, "warehouse_dir output_dir --database"),
    "train": (scoring.train_diabetes_model, "tables_dir model_dir"),
    "score": (scoring.score_delivered_patients, "data_dir model_dir output_dir"),
    "history": (parse.patient_demographic_history, "data_dir output_dir"),
    "sketch": (exports.approx_patient_counts, "tables_dir output_dir"),
    "export": (exports.export_patient_bundles, "tables_dir output_dir"),
    "deidentify": (exports.deidentified_extract, "tables_dir secret output_dir"),
}
_QUERY_MODULES = (
    ingest_queries,
    quality_queries,
    population_queries,
    longitudinal_queries,
    model_queries,
)
_STREAMS = {
    "ingest": bundles.BundleIngest,
    "prevalence": bundles.ConditionPrevalence,
    "current-results": labs.CurrentLabResults,
    "quality": labs.QualityMonitor,
    "alerts": labs.RangeAlerts,
    "turnaround": labs.ResultTurnaround,
}
_PARAMETERS = {
    "source": {"help": "file, folder or glob pattern of bundles"},
    "output_dir": {"help": "folder to write to"},
    "tables_dir": {"help": "folder of the flat Parquet tables"},
    "data_dir": {"help": "folder of the Parquet tables to read"},
    "report_dir": {"help": "folder for the quality report"},
    "warehouse_dir": {"help": "folder of the warehouse"},
    "findings_dir": {"help": "folder for the findings"},
    "model_dir": {"help": "folder of the model"},
    "script": {"help": "file of Spark SQL statements"},
    "old_release": {
        "type": int,
        "help": "number of the earlier release; the first load is 1",
    },
    "new_release": {"type": int, "help": "number of the later release"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "query": {"help": "Spark SQL over the four tables and three views"},
    "n_patients": {"type": int, "help": "number of patients to invent"},
    "secret": {
        "type": lambda path: Path(path).read_text("utf-8").strip(),
        "metavar": "secret_file",
        "help": "local file that holds the secret behind the pseudonyms",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed gives the same patients",
    },
    "--documents": {
        "action": "store_true",
        "help": "each file is one exported bundle, not NDJSON",
    },
    "--model-dir": {"help": "folder of the model"},
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that a stopped run finished",
    },
    "--strict": {"action": "store_true", "help": "stop at a malformed line"},
    "--database": {"help": "catalog database to register the warehouse in"},
    "--buckets": {
        "type": int,
        "help": "cluster the tables by patient into this many buckets",
    },
    "--save-in": {
        "help": "folder in which to save the whole result as a Parquet table"
    },
    "--every": {"help": "keep running, with a batch this often, such as '1 minute'"},
}


def _run_query(
    spark: SparkSession,
    chosen: Callable,
    data_dir: str,
    save_in: str | None,
    **options: str | None,
) -> DataFrame:
    result_df = chosen(spark, data_dir, **options)
    query_name = chosen.__name__
    return (
        write_tables({query_name: result_df}, save_in)[query_name]
        if save_in
        else result_df
    )


def _run_stream(
    spark: SparkSession,
    chosen: type[StreamJob],
    inbox: str,
    output_dir: str,
    every: str | None,
    data_dir: str | None = None,
) -> DataFrame:
    static_dfs = (
        read_inputs(spark, data_dir, *chosen.static_tables)
        if chosen.static_tables
        else []
    )
    job = chosen(spark, output_dir, *static_dfs)
    job.start(read_stream(spark, inbox, chosen.input_table), every).awaitTermination()
    return job.result()


def _add_command(
    subparsers, name: str, doc_source: Callable, parameters: str, **defaults
) -> None:
    description = inspect.getdoc(doc_source)
    command_parser = subparsers.add_parser(
        name, help=description.split("\n")[0], description=description
    )
    command_parser.set_defaults(**defaults)
    for parameter in parameters.split():
        command_parser.add_argument(parameter, **_PARAMETERS[parameter])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Clinical-records analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, parameters) in _JOBS.items():
        _add_command(subparsers, name, job, parameters, job=job)

    group_parser = subparsers.add_parser(
        "query", help="Run one check, analysis or model on a folder of tables."
    )
    query_subparsers = group_parser.add_subparsers(required=True, metavar="name")
    for module in _QUERY_MODULES:
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                model_option = (
                    " --model-dir"
                    if "model_dir" in inspect.signature(query).parameters
                    else ""
                )
                _add_command(
                    query_subparsers,
                    name,
                    query,
                    f"data_dir --save-in{model_option}",
                    job=_run_query,
                    chosen=query,
                )

    group_parser = subparsers.add_parser(
        "stream", help="Run a streaming job, or let it catch up and stop."
    )
    stream_subparsers = group_parser.add_subparsers(required=True, metavar="name")
    for name, job_cls in _STREAMS.items():
        parameters = "inbox output_dir --every" + (
            " data_dir" if job_cls.static_tables else ""
        )
        _add_command(
            stream_subparsers,
            name,
            job_cls,
            parameters,
            job=_run_stream,
            chosen=job_cls,
        )
    return parser


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the CLI arguments and preview its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    result = options.pop("job")(build_session(), **options)
    if isinstance(result, DataFrame):
        _show(result)
    elif isinstance(result, list):
        for statement, df in result:
            print(statement)
            df.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, batch.BatchOutput):
        _show(
            result.table("quality", quality.CHECKS_TABLE).orderBy(
                "section", "table_name", "subject"
            )
        )
        for name in findings.CLINICAL_FINDINGS:
            print(name)
            _show(result.table("findings", name))


if __name__ == "__main__":
    main()
