"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wardlight.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared scratch root."""
    return files.join(
        get_scratch_root(spark), f"wardlight-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized by a block or decorated job on exit. Output must be written before then."""
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table in shared scratch storage and read them back.

    This truncates lineage, tolerates executor loss and gives the planner accurate size statistics.
    The table is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    Filters on the `partition_by` column benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    if (scope := _scope.get()) is None:
        files.remove_at_exit(spark, path)
    else:
        scope.callback(files.remove, spark, path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if partition_by else materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse across multiple outputs, and unpersist on exit.

    Lineage is preserved, so blocks lost with an executor are recomputed.
    """
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
