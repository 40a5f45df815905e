"""Run an analyst's SQL script against the latest version of a warehouse."""

import re
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.updates import apply_lab_feed
from wardlight.scaling.scratch import new_scratch_path, get_scratch_root
from wardlight.sources import files
from wardlight.sources.warehouse import Warehouse

# Match comments and quoted text first so semicolons inside them are not treated as delimiters.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<comment> --[^\n]* | /\* (?: /\*.*?\*/ | . )*? \*/ )
        | \b[rR]'[^']*' | \b[rR]"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
        | \S""",
    re.DOTALL | re.VERBOSE,
)


class StatementResult(NamedTuple):
    """A SQL statement and its result set."""

    statement: str
    rows: DataFrame


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons, skipping empty and comment-only statements."""
    statements, start, has_code = [], 0, False
    for token in _SQL_TOKEN_PATTERN.finditer(script + "\n;"):
        if token[0] != ";":
            has_code |= not token["comment"]
            continue
        if has_code:
            statements.append(script[start : token.start()].strip())
        start, has_code = token.end(), False
    return statements


def run_script(
    spark: SparkSession, warehouse_dir: str, script: str, database: str | None = None
) -> list[StatementResult]:
    """Run a script file's statements in order and return any result sets they produce.

    Each result is materialized in the shared checkpoint directory before the next statement starts,
    so the first failure stops the script. The script runs in an isolated session: the caller's
    temporary views cannot shadow a table, and `SET` or `USE` statements do not affect the caller.
    """
    sql_text = files.read_text(spark, script)
    if sql_text is None:
        raise FileNotFoundError(f"No script at {script}")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(
        Warehouse.open(session, warehouse_dir, database).database
    )
    results = []
    for statement in split_statements(sql_text):
        result_df = session.sql(statement)
        if result_df.columns:
            results.append(StatementResult(statement, result_df.checkpoint()))
    return results


def a1c_by_year_after_lab_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the lab feed in `data_dir` to the warehouse, then run the example script and return its report."""
    warehouse_dir = warehouse_dir or new_scratch_path(spark, "warehouse")
    apply_lab_feed(spark, data_dir, warehouse_dir)
    with resources.as_file(
        resources.files(__package__) / "examples" / "a1c_by_year.sql"
    ) as script_path:
        return run_script(spark, warehouse_dir, f"file:{script_path}")[-1].rows
