"""Shared file source, directory layout and startup logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from wardlight.schemas import SCHEMAS
from wardlight.session import session_settings
from wardlight.sources import files

# Session settings override these defaults. A streaming query copies its configuration at startup.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    schema_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema `schema_name`."""
    reader = spark.readStream.schema(SCHEMAS[schema_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """In update mode, emit one aggregated row per key in a batch, with `is_new` marking first-seen keys.

    This replaces `dropDuplicates`, which shuffles every duplicate to the task that owns its key.
    Partial aggregation combines duplicates before the shuffle. Batches are identified by their
    timestamp, which Spark records and reuses on retry.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )


class StreamJob(ABC):
    """Base class for a streaming query that maintains output tables in `folder`, on shared storage.

    The tables can be read at any time, including from sessions that are not running the job.
    """

    # Names of the streaming input table and of the static tables passed to the constructor after `folder`.
    input_table: str
    static_tables: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform`'s output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval `every`, such as '1 minute'.

        Without `every`, process all available data and stop. `state_partitions` defaults to the
        shuffle partition count and is fixed by the first run in a directory.
        """
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(spark, settings):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.path("_checkpoint"))
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop and return the result."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()
        return self.result()
