"""Parquet table sinks for streaming micro-batches.

Each batch writes a directory and then commits it to the table's small manifest. Readers use the
manifest, so they avoid listing old directories and skip uncommitted ones. A batch retried after a
failure replaces its previous attempt, which gives exactly-once semantics.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardlight.functions.frames import union_by_name
from wardlight.operators.ingest.upserts import get_latest_per_key
from wardlight.scaling import layout
from wardlight.scaling.skew import join_small_table
from wardlight.sources import files


class _BatchTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._manifest = files.join(folder, "_manifest.json")


class AppendTable(_BatchTable):
    """Append-only sink. Spark batch IDs are consecutive, so the manifest records only the last one."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch."""
        if batch_id <= self._last_batch():
            files.write_json(self.spark, self._manifest, {"last_batch": batch_id - 1})
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._path(batch_id)
        )
        files.write_json(self.spark, self._manifest, {"last_batch": batch_id})

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.spark.read.schema(self.schema).parquet(
            *map(self._path, range(self._last_batch() + 1))
        )

    def _last_batch(self) -> int:
        return (files.read_json(self.spark, self._manifest) or {}).get("last_batch", -1)

    def _path(self, batch_id: int) -> str:
        return files.join(self.folder, f"batch-{batch_id:010d}")


class _SortedRun(NamedTuple):
    """A directory holding the changes from `batches` consecutive batches, partitioned into key ranges."""

    name: str
    batches: int
    ranges: int


class UpsertTable(_BatchTable):
    """Merge-on-read sink that exposes the latest row per key. Each batch writes only its changed keys.

    Once `merge_every` runs with the same batch count accumulate, they are compacted into one run,
    clustered by the `found_by` lookup columns. Both the number of active directories and write
    amplification grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        found_by: Sequence[str] | None = None,
        merge_every: int = 8,
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.found_by = list(found_by or keys)
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its rows read back from storage. `df` must have at most one row per key."""
        previous_runs = self._runs(before=batch_id)
        run = _SortedRun(self._new_name(batch_id), 1, 1)
        versioned_df = df.select(
            *self.schema.names, lit(batch_id).cast("bigint").alias("batch_id")
        )
        layout.write_ranges(versioned_df, self._path(run))
        runs = [*previous_runs, run]
        while (
            len(runs) >= self.merge_every
            and runs[-self.merge_every].batches == runs[-1].batches
        ):
            runs[-self.merge_every :] = [
                self._merge(runs[-self.merge_every :], batch_id)
            ]
        files.write_json(
            self.spark,
            self._manifest,
            {"last_batch": batch_id, "runs": runs, "earlier": previous_runs},
        )
        return self._load([self._path(run)]).drop("batch_id")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of its last committed batch, or as it was before the running batch `before`."""
        return self._newest(
            self._load([self._path(run) for run in self._runs(before)])
        ).drop("batch_id")

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` that match `keys_df` on `found_by`, scanning only the affected key ranges."""
        runs = self._runs(before)
        keys_df = keys_df.select(*self.found_by).distinct()
        affected_ranges = layout.get_affected_ranges(
            keys_df, self.found_by, max((run.ranges for run in runs), default=1)
        )
        folders = [
            layout.list_range_folders(
                self.spark, self._path(run), run.ranges, affected_ranges
            )
            for run in runs
        ]
        versions_df = self._load(sum(folders, []))
        matched_df = (
            join_small_table(versions_df, keys_df, self.found_by, "left_semi")
            if runs
            else versions_df
        )
        return self._newest(matched_df).select(*self.schema.names)

    def folded(
        self, changes_df: DataFrame, batch_id: int, **agg_fns: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate each named column of `changes_df` with its stored value and return the affected rows.

        This scans the whole table, so it is best suited to summary tables.
        """
        return (
            union_by_name(
                [
                    self.read(before=batch_id),
                    changes_df.withColumn("touched", lit(True)),
                ]
            )
            .groupBy(*self.keys)
            .agg(
                F.max("touched").alias("touched"),
                *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()],
            )
            .filter("touched")
            .drop("touched")
        )

    def superseded_folders(self) -> list[str]:
        """List run directories not needed by readers or a batch retry, for a retention policy to remove."""
        manifest = files.read_json(self.spark, self._manifest) or {
            "runs": [],
            "earlier": [],
        }
        referenced_runs = {name for name, *_ in manifest["runs"] + manifest["earlier"]}
        all_paths = files.glob_paths(self.spark, files.join(self.folder, "run-*"))
        return [
            folder
            for folder in all_paths
            if folder.rsplit("/", 1)[-1] not in referenced_runs
        ]

    def _runs(self, before: int | None) -> list[_SortedRun]:
        manifest = files.read_json(self.spark, self._manifest)
        if manifest is None:
            return []
        return [
            _SortedRun(*run)
            for run in manifest[
                "earlier" if before == manifest["last_batch"] else "runs"
            ]
        ]

    def _merge(self, runs: Sequence[_SortedRun], batch_id: int) -> _SortedRun:
        versions_df = self._load([self._path(run) for run in runs])
        merged_run = _SortedRun(
            self._new_name(batch_id),
            sum(run.batches for run in runs),
            layout.compute_range_count(versions_df),
        )
        layout.write_ranges(
            self._newest(versions_df),
            self._path(merged_run),
            self.found_by,
            merged_run.ranges,
        )
        return merged_run

    def _new_name(self, batch_id: int) -> str:
        return f"run-{batch_id:010d}-{uuid.uuid4().hex[:8]}"

    def _path(self, run: _SortedRun) -> str:
        return files.join(self.folder, run.name)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        versioned_schema = StructType(list(self.schema)).add("batch_id", "long")
        return self.spark.read.schema(versioned_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_per_key(versions_df, self.keys, ["batch_id"])
