"""Streaming jobs over the lab feed, in which each message is a full snapshot of one result."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from wardlight.functions.dates import micros_between, to_utc_date
from wardlight.functions.frames import union_by_name
from wardlight.functions.numbers import nan_to_null
from wardlight.operators.ingest.upserts import MESSAGE_ORDER, get_latest_per_key
from wardlight.operators.population.cohorts import diabetes_cohort, add_cohort_flag
from wardlight.operators.quality.rules import MISSING_VALUE_THRESHOLDS
from wardlight.scaling.scratch import cached, materialize, scratch_scope
from wardlight.scaling.skew import fits_broadcast, skew_join
from wardlight.streaming.job import StreamJob, aggregate_with_new_key_flag
from wardlight.streaming.sinks import AppendTable, UpsertTable
from wardlight.vocabulary import WITHDRAWN

_DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)
# Salt values per lab when the catalog is too large to broadcast, since a few common labs skew the join.
_CATALOG_SLICES = 32


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages within and across batches. A replayed message is identical in every column."""
    return (
        aggregate_with_new_key_flag(messages_df, messages_df.columns)
        .filter("is_new")
        .drop("is_new")
    )


class QualityMonitor(StreamJob):
    """Grade the missing-value rate and count late messages per site and UTC issue date."""

    input_table = "lab_feed"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, late_after: timedelta = _DAY):
        super().__init__(spark, folder)
        self.late_after = late_after
        schema = (
            "source_site string, issue_day date,"
            " n_messages bigint, n_missing bigint, n_late bigint, status string"
        )
        self.grades = UpsertTable(
            spark, self.path("grades"), schema, ["source_site", "issue_day"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            micros_between("issued_at", "received_at") > self.late_after // _MICROSECOND
        )
        messages_df = stream_df.select(
            "message_id",
            "source_site",
            to_utc_date("issued_at").alias("issue_day"),
            nan_to_null("value").isNull().cast("int").alias("n_missing"),
            is_late.cast("int").alias("n_late"),
        )
        return _deduplicate_messages(messages_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn("n_messages", lit(1))
        counts_df = self.grades.folded(
            changes_df, batch_id, n_messages=F.sum, n_missing=F.sum, n_late=F.sum
        )
        status = MISSING_VALUE_THRESHOLDS.status(expr("n_missing * 100 / n_messages"))
        self.grades.write(counts_df.withColumn("status", status), batch_id)

    def result(self) -> DataFrame:
        return self.grades.read()


class RangeAlerts(StreamJob):
    """Emit one alert per message whose value is outside the catalog's limits for its lab and unit.

    Only messages that trigger an alert are stored in state and joined to the diabetes cohort.
    """

    input_table = "lab_feed"
    static_tables = ("lab_catalog", "conditions")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        conditions: DataFrame,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.conditions = conditions
        schema = (
            "message_id bigint, observation_id string, patient_id string,"
            " lab_name string, value double, flag string, is_diabetic int"
        )
        self.alerts = AppendTable(spark, self.path("alerts"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        num_salts = 1 if fits_broadcast(self.catalog) else _CATALOG_SLICES
        salted_catalog_df = self.catalog.withColumn(
            "slice", explode(lit(list(range(num_salts))))
        )
        value = nan_to_null("value")
        flag = when(value < col("low_limit"), "low").when(
            value > col("high_limit"), "high"
        )
        return _deduplicate_messages(
            stream_df.filter(~col("status").eqNullSafe(WITHDRAWN))
            .withColumn("slice", pmod(F.hash("message_id"), lit(num_salts)))
            .join(
                broadcast(salted_catalog_df) if num_salts == 1 else salted_catalog_df,
                ["loinc_code", "unit", "slice"],
            )
            .select(
                "message_id",
                "observation_id",
                "patient_id",
                "lab_name",
                "value",
                flag.alias("flag"),
            )
            .filter("flag IS NOT NULL")
        )

    @cached_property
    def _cohort(self) -> DataFrame:
        """The diabetes cohort, materialized once so that later batches do not rescan the conditions table."""
        return materialize(diabetes_cohort(self.conditions))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as alerts_df:
            self.alerts.write(add_cohort_flag(alerts_df, self._cohort), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CurrentLabResults(StreamJob):
    """Maintain each patient's current result per lab, handling corrections, withdrawals and late messages.

    State holds the latest message for each result. An incoming result is compared only with the current
    result for its (patient, lab) key, `_SLOT`. The latest version of every result is also stored in
    `by_slot`, but a key's history is read only when its current result is withdrawn, reassigned or backdated.
    """

    input_table = "lab_feed"
    output_mode = "update"
    _SLOT = ["patient_id", "loinc_code"]
    _SHOWN = "observation_id string, value double, unit string, effective_date string, status string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"patient_id string, loinc_code string, {self._SHOWN}, issued_at timestamp, message_id bigint"
        self.by_id = UpsertTable(spark, self.path("by_id"), schema, ["observation_id"])
        self.by_slot = UpsertTable(
            spark,
            self.path("by_slot"),
            schema,
            [*self._SLOT, "observation_id"],
            self._SLOT,
        )
        self.current = UpsertTable(spark, self.path("current"), schema, self._SLOT)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.filter("observation_id IS NOT NULL").select(
            *self.by_id.schema.names
        )
        return get_latest_per_key(messages_df, ["observation_id"], MESSAGE_ORDER)

    @scratch_scope()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = self.by_slot.keys
        incoming_df = self.by_id.write(batch_df, batch_id)
        # A correction may reassign a result to another patient or lab, so write a tombstone for its old key.
        tombstones_df = (
            self.by_id.find(incoming_df, before=batch_id)
            .select(*join_keys)
            .join(incoming_df, join_keys, "left_anti")
        )
        changes_df = self.by_slot.write(
            union_by_name([incoming_df, tombstones_df]).dropna(subset=self._SLOT),
            batch_id,
        )

        revisions_df = changes_df.select(
            *join_keys, struct(self._rank().alias("rank")).alias("revision")
        )
        is_demoted = col("revision").isNotNull() & coalesce(
            col("revision.rank") < self._rank(), lit(True)
        )
        current_df = self.current.find(changes_df, before=batch_id).join(
            revisions_df, join_keys, "left"
        )
        current_df = materialize(
            current_df.withColumn("fell", is_demoted).drop("revision")
        )
        candidate_dfs = [changes_df, current_df.filter("NOT fell")]
        if not current_df.filter("fell").isEmpty():
            candidate_dfs.append(self.by_slot.find(current_df.filter("fell")))
        latest_expr = max_by(
            struct(*self.current.schema.names[len(self._SLOT) :]), self._rank()
        )
        latest_df = (
            union_by_name(candidate_dfs)
            .groupBy(*self._SLOT)
            .agg(latest_expr.alias("latest"))
        )
        self.current.write(latest_df.select(*self._SLOT, "latest.*"), batch_id)

    @staticmethod
    def _rank() -> Column:
        """Return the sort key for results of the same patient and lab, or null for invalid results."""
        is_valid = (
            ~col("status").eqNullSafe(WITHDRAWN)
            & nan_to_null("value").isNotNull()
            & col("effective_date").isNotNull()
        )
        return when(is_valid, struct("effective_date", *MESSAGE_ORDER))

    def result(self) -> DataFrame:
        return (
            self.current.read()
            .filter("observation_id IS NOT NULL")
            .drop(*MESSAGE_ORDER)
        )


class ResultTurnaround(StreamJob):
    """Pair each result's first preliminary message with the first final message issued at or after it.

    A late message can change either timestamp, so all issue times are retained. They are stored in a
    table because a per-result list would grow without bound if a sender reused one ID. A result's
    history is read only when a preliminary message sets its start time or moves it earlier.
    """

    input_table = "lab_feed"

    def __init__(self, spark: SparkSession, folder: str, slow_after: timedelta = _DAY):
        super().__init__(spark, folder)
        self.slow_after = slow_after
        issues_schema = "observation_id string, is_final boolean, issued_at timestamp"
        pairs_schema = (
            "observation_id string, preliminary_at timestamp, final_at timestamp,"
            " wait_seconds bigint, outcome string"
        )
        self.issues = UpsertTable(
            spark,
            self.path("issues"),
            issues_schema,
            ["observation_id", "is_final", "issued_at"],
            ["observation_id"],
        )
        self.pairs = UpsertTable(
            spark, self.path("pairs"), pairs_schema, ["observation_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        filtered_df = stream_df.filter(
            "observation_id IS NOT NULL AND status IN ('preliminary', 'final')"
        )
        return filtered_df.selectExpr(
            "observation_id", "status = 'final' AS is_final", "issued_at"
        )

    @scratch_scope()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.issues.write(batch_df.distinct(), batch_id)
        existing_pairs_df = materialize(self.pairs.find(incoming_df, before=batch_id))
        starts_df = (
            incoming_df.filter("NOT is_final")
            .groupBy("observation_id")
            .agg(F.min("issued_at").alias("opens_at"))
        )
        changed_starts_df = starts_df.join(
            existing_pairs_df, "observation_id", "left"
        ).filter("(opens_at < preliminary_at) IS NOT FALSE")
        unpivot_expr = (
            "stack(2, false, preliminary_at, true, final_at) AS (is_final, issued_at)"
        )
        event_dfs = [
            incoming_df,
            existing_pairs_df.selectExpr("observation_id", unpivot_expr),
            self.issues.find(changed_starts_df, before=batch_id),
        ]
        self.pairs.write(self._paired(materialize(union_by_name(event_dfs))), batch_id)

    def _paired(self, events_df: DataFrame) -> DataFrame:
        keys = ["observation_id"]
        starts_df = (
            events_df.filter("NOT is_final")
            .groupBy(*keys)
            .agg(F.min("issued_at").alias("preliminary_at"))
        )
        first_final_at = expr(
            "min(issued_at) FILTER (WHERE is_final AND issued_at >= preliminary_at)"
        )
        wait_seconds = col("wait_seconds")
        outcome = (
            when(wait_seconds.isNull(), "open")
            .when(wait_seconds <= self.slow_after.total_seconds(), "on_time")
            .otherwise("slow")
        )
        return (
            skew_join(events_df, starts_df, keys, "inner")
            .groupBy(*keys, "preliminary_at")
            .agg(first_final_at.alias("final_at"))
            .withColumn("wait_micros", micros_between("preliminary_at", "final_at"))
            .withColumn("wait_seconds", expr("wait_micros div 1000000"))
            .withColumn("outcome", outcome)
        )

    def result(self) -> DataFrame:
        return self.pairs.read()
