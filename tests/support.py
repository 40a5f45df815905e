"""Helpers for building small inputs and comparing results."""

import hashlib
import inspect
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.scaling.skew import BROADCAST_SETTING, HOT_ROWS_SETTING
from wardlight.schemas import SCHEMAS, TABLE_NAMES
from wardlight.session import session_settings
from wardlight.specification import get_sql_specification

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Exercise the large-scale code paths on small inputs by disabling broadcasts and lowering the hot-key threshold.
SIMULATED_CLUSTER_CONF = {
    HOT_ROWS_SETTING: "12",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
# With these settings, 100 IDs exceed the broadcast threshold.
LARGE_BATCH_CONF = {
    BROADCAST_SETTING: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_module_functions(*modules):
    """Return the functions defined in the given modules, excluding imported ones."""
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    ]


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts using the table's declared schema. Omitted columns are null."""
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, list(rows)), SCHEMAS[table_name]
    )


def create_df_from_tuples(spark, table_name, columns, rows):
    """Create a DataFrame with the declared schema from tuples of the given columns. Other columns are null."""
    return create_df(
        spark,
        table_name,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def create_clinical_dfs(spark, **rows_by_table):
    return {
        name: create_df(spark, name, rows_by_table.get(name, []))
        for name in TABLE_NAMES
    }


def write_test_tables(folder, rows_by_table):
    """Write every declared table to `folder` as Parquet. Tables missing from `rows_by_table` are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def make_bundle_json(*resources):
    entries = [{"resource": resource} for resource in resources]
    return json.dumps(
        {"resourceType": "Bundle", "type": "collection", "entry": entries}
    )


def make_bundle_line_rows(*payloads, first=0):
    """Build one `bundle_lines` row per payload, with timestamps one minute apart."""
    return [
        {
            "line_id": line_id,
            "source_site": "north",
            "received_at": BASE_TIMESTAMP + timedelta(minutes=line_id),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads, start=first)
    ]


def create_bundle_lines_df(spark, *payloads, first=0):
    return create_df(
        spark, "bundle_lines", make_bundle_line_rows(*payloads, first=first)
    )


def generate_synthetic_id(*seed):
    """Generate a deterministic synthetic ID that compresses as poorly as a real one."""
    return hashlib.md5(repr(seed).encode()).hexdigest()


def generate_observations(count):
    """Generate synthetic `observations` rows, ten per patient."""
    return [
        {
            "observation_id": generate_synthetic_id("result", i),
            "patient_id": generate_synthetic_id("patient", i // 10),
            "encounter_id": generate_synthetic_id("visit", i),
            "status": "final",
        }
        for i in range(count)
    ]


def run_sql(folder, sql):
    """Run DuckDB SQL against the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
        for file in Path(folder).glob("*.parquet"):
            if file.stem not in SCHEMAS and file.stem in sql:
                connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(sql))


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row):
    non_float_key = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_float_key, [
        (1, 0) if math.isnan(v) else (0, round(v, 6))
        for v in row
        if isinstance(v, float)
    ]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that the rows match as multisets. Each input may be a DataFrame, an Arrow table or a list of tuples."""
    sides = [
        side if isinstance(side, list) else collect_tuples(side)
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (sorted(side, key=_sort_key) for side in sides)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_reference_sql(query, spark, folder):
    """Assert that the query matches its reference SQL in column names, integer and float types, and rows."""
    actual = query(spark, folder).toArrow()
    expected = run_sql(folder, get_sql_specification(query))
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(actual_field.type) or pa.types.is_floating(
            actual_field.type
        ):
            assert actual_field.type == expected_field.type, actual_field.name
    assert_same_rows(actual, expected)


@contextmanager
def measured_traffic(spark, folder):
    """Yield metrics for shuffled rows, shuffled bytes and written rows, populated from an event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    metrics = SimpleNamespace()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    metrics.shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    metrics.written_rows = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )


def get_physical_plan(df):
    """Return the physical plan as text, without truncating expression lists."""
    with session_settings(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}
    ):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()
