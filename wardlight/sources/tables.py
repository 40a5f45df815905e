"""Read and write folders of Parquet tables, where table `name` is the file or folder `name.parquet`."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wardlight.scaling.concurrency import parallel_map
from wardlight.schemas import SCHEMAS, TABLE_NAMES, Tables
from wardlight.sources import files

_SUFFIX = ".parquet"
_STATUS_FILE = "_status.json"


class UnfinishedOutputError(RuntimeError):
    """Raised when the job that wrote a folder of tables did not finish."""


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`."""
    return files.join(folder, name + _SUFFIX)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema declared for it in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables with their declared schemas, in the order given."""
    _require_finished_tables(spark, folder, names)
    return [read_table(spark, folder, name) for name in names]


def read_clinical(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four clinical tables with their declared schemas, keyed by table name."""
    return dict(zip(TABLE_NAMES, read_inputs(spark, folder, *TABLE_NAMES)))


def read_tables(
    spark: SparkSession, folder: str, names: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Read all tables in `folder`, or only those listed in `names`, inferring their schemas.

    Raises FileNotFoundError if none are found, and UnfinishedOutputError if a write is incomplete.
    """
    _require_finished_tables(spark, folder, names)
    pattern = "*" if names is None else "{" + ",".join(names) + "}"
    paths = {
        path.rsplit("/", 1)[-1].removesuffix(_SUFFIX): path
        for path in files.glob_paths(spark, table_path(folder, pattern))
    }
    if not paths:
        raise FileNotFoundError(f"No Parquet tables in {folder}")
    return parallel_map(spark, lambda name: spark.read.parquet(paths[name]), paths)


def write_tables(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Overwrite one Parquet table per entry and return DataFrames that read the written files.

    Nothing else in the folder is touched. The tables are marked unfinished until all are written,
    so that a mix of old and new tables is never read as one set.
    """
    spark = next(iter(tables.values())).sparkSession
    status_path = files.join(folder, _STATUS_FILE)
    other_unfinished = _get_unfinished_tables(spark, folder) - set(tables)

    def write_table(name: str) -> DataFrame:
        path = table_path(folder, name)
        tables[name].write.mode("overwrite").parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    files.write_json(
        spark, status_path, {"unfinished": sorted(other_unfinished | set(tables))}
    )
    written_tables = parallel_map(spark, write_table, tables)
    files.write_json(spark, status_path, {"unfinished": sorted(other_unfinished)})
    return written_tables


def _get_unfinished_tables(spark: SparkSession, folder: str) -> set[str]:
    status = files.read_json(spark, files.join(folder, _STATUS_FILE))
    return set(status["unfinished"]) if status else set()


def _require_finished_tables(
    spark: SparkSession, folder: str, names: Collection[str] | None
) -> None:
    unfinished = sorted(
        n for n in _get_unfinished_tables(spark, folder) if names is None or n in names
    )
    if unfinished:
        raise UnfinishedOutputError(
            f"Writing {unfinished} in {folder} was not finished."
        )
