"""Streaming jobs over bundle lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlight.functions.frames import alias_columns
from wardlight.operators.ingest.flatten import (
    MALFORMED_LINES,
    split_into_tables,
    flatten_records,
    flatten_with_rejects,
    malformed_lines,
    build_record_index,
)
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.scratch import cached
from wardlight.schemas import CLINICAL_TABLES, CONDITIONS, SCHEMAS, TABLE_NAMES
from wardlight.streaming.job import StreamJob, aggregate_with_new_key_flag
from wardlight.streaming.sinks import AppendTable, UpsertTable


class BundleIngest(StreamJob):
    """Flatten incoming bundles into the four clinical tables, tagging each row with its `line_id`.

    The job is stateless and does not shuffle. Malformed lines are written to the `malformed_lines` table.
    """

    input_table = "bundle_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schemas = {
            t.name: StructType(list(t.schema)).add("line_id", "long")
            for t in CLINICAL_TABLES
        }
        schemas[MALFORMED_LINES] = SCHEMAS["bundle_lines"]
        self.tables = {
            name: AppendTable(spark, self.path(name), schemas[name]) for name in schemas
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return flatten_with_rejects(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records_df:
            table_dfs = split_into_tables(records_df, "line_id")
            table_dfs[MALFORMED_LINES] = malformed_lines(
                records_df, "line_id", "source_site", "received_at"
            )
            parallel_map(
                self.spark,
                lambda name: self.tables[name].write(table_dfs[name], batch_id),
                table_dfs,
            )

    def result(self) -> DataFrame:
        """Return table_name, line_id, record_id and patient_id for each stored clinical record."""
        index_df = build_record_index(
            {name: self.tables[name].read() for name in TABLE_NAMES}, "line_id"
        )
        return index_df.select("table_name", "line_id", "record_id", "patient_id")


class ConditionPrevalence(StreamJob):
    """Maintain the exact distinct patient count and first and last seen times per diagnosis label.

    State has one small entry per (label, patient) pair and is partitioned by both, so a common
    diagnosis does not become a hot key.
    """

    input_table = "bundle_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "condition_display string, patients_affected bigint,"
            " first_seen timestamp, last_seen timestamp"
        )
        self.counts = UpsertTable(
            spark, self.path("counts"), schema, ["condition_display"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        diagnoses_df = flatten_records(
            stream_df.select("received_at", "payload"), [CONDITIONS]
        ).filter("condition_display IS NOT NULL AND patient_id IS NOT NULL")
        agg_exprs = alias_columns(
            first_seen=F.min("received_at"), last_seen=F.max("received_at")
        )
        return aggregate_with_new_key_flag(
            diagnoses_df, ["condition_display", "patient_id"], *agg_exprs
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn(
            "patients_affected", col("is_new").cast("bigint")
        )
        counts_df = self.counts.folded(
            changes_df,
            batch_id,
            patients_affected=F.sum,
            first_seen=F.min,
            last_seen=F.max,
        )
        self.counts.write(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
