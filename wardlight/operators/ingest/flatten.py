"""Flatten Patient, Condition, Encounter and Observation resources into table rows.

Bundles are decoded once into *records*: one wide row per resource with `table_name`, `record_id`
and the columns of the requested tables. `select_table_rows` then extracts a single table.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wardlight.functions.dates import day_prefix
from wardlight.functions.frames import union_by_name
from wardlight.functions.text import reference_id
from wardlight.operators.ingest.decode import (
    decode_bundles,
    is_blank,
    resolve_local_references,
    unnest_entries,
)
from wardlight.schemas import CHILD_TABLES, CLINICAL_TABLES, Table, Tables

MALFORMED_LINES = "malformed_lines"

_REFERENCE_SCHEMA = "struct<reference: string>"
_CONCEPT_SCHEMA = "struct<coding: array<struct<code: string, display: string>>>"

# Read schema for each resource type, in addition to `resourceType` and `id`.
RESOURCE_FIELDS = {
    "Patient": {
        "gender": "string",
        "birthDate": "string",
        "extension": "array<struct<url: string, valueString: string>>",
        "address": "array<struct<postalCode: string>>",
    },
    "Condition": {
        "subject": _REFERENCE_SCHEMA,
        "code": _CONCEPT_SCHEMA,
        "onsetDateTime": "string",
        "clinicalStatus": _CONCEPT_SCHEMA,
    },
    "Encounter": {
        "subject": _REFERENCE_SCHEMA,
        "class": "struct<code: string>",
        "period": "struct<start: string>",
        "status": "string",
    },
    "Observation": {
        "subject": _REFERENCE_SCHEMA,
        "encounter": _REFERENCE_SCHEMA,
        "code": _CONCEPT_SCHEMA,
        "valueQuantity": "struct<value: variant, unit: string>",
        "effectiveDateTime": "string",
        "status": "string",
    },
}

# Use the first race extension, even if it has no `valueString`.
_RACE_EXPR = (
    "get(filter(resource.extension, item -> contains(item.url, 'race')), 0).valueString"
)
# A plain cast would also accept quoted numbers and booleans.
_NUMERIC_VALUE_EXPR = """if(schema_of_variant(resource.valueQuantity.value) IN ('STRING', 'BOOLEAN'),
    NULL, try_cast(resource.valueQuantity.value AS double))"""

# Source expression for each column, relative to an entry. `subjectId` and `encounterId` are the
# resolved reference ids, and clinical datetimes are truncated to dates later. `get` returns null
# for an empty array, whereas [0] would fail.
COLUMN_SOURCES = {
    "patients": {
        "patient_id": "resource.id",
        "gender": "resource.gender",
        "birth_date": "resource.birthDate",
        "race": _RACE_EXPR,
        "postal_code": "get(resource.address, 0).postalCode",
    },
    "conditions": {
        "patient_id": "subjectId",
        "snomed_code": "get(resource.code.coding, 0).code",
        "condition_display": "get(resource.code.coding, 0).display",
        "onset_date": "resource.onsetDateTime",
        "clinical_status": "get(resource.clinicalStatus.coding, 0).code",
    },
    "encounters": {
        "patient_id": "subjectId",
        "encounter_class": "resource.class.code",
        "encounter_start": "resource.period.start",
        "status": "resource.status",
    },
    "observations": {
        "patient_id": "subjectId",
        "encounter_id": "encounterId",
        "loinc_code": "get(resource.code.coding, 0).code",
        "lab_display": "get(resource.code.coding, 0).display",
        "value": _NUMERIC_VALUE_EXPR,
        "unit": "resource.valueQuantity.unit",
        "effective_date": "resource.effectiveDateTime",
        "status": "resource.status",
    },
}


def _get_resource_fields(tables: Sequence[Table]) -> dict[str, str]:
    fields = {"resourceType": "string", "id": "string"}
    for table in tables:
        fields |= RESOURCE_FIELDS[table.resource_type]
    return fields


def _build_resource_schema(tables: Sequence[Table]) -> str:
    return (
        "struct<"
        + ", ".join(map(": ".join, _get_resource_fields(tables).items()))
        + ">"
    )


def _extract_records(
    bundles: DataFrame, tables: Sequence[Table], resolved: bool = False
) -> DataFrame:
    entries = unnest_entries(bundles)
    passthrough_cols = [name for name in entries.columns if name != "entry"]
    reference_fields = [
        name
        for name, dtype in _get_resource_fields(tables).items()
        if dtype == _REFERENCE_SCHEMA and not resolved
    ]
    id_cols = [
        reference_id(f"entry.resource.{name}.reference").alias(f"{name}Id")
        for name in reference_fields
    ]
    when_clauses = defaultdict(str)
    for table in tables:
        for name, source in {
            "table_name": f"'{table.name}'",
            **COLUMN_SOURCES[table.name],
        }.items():
            when_clauses[name] += f" WHEN '{table.resource_type}' THEN {source}"
    case_exprs = [
        f"CASE resource.resourceType {clauses} END AS {name}"
        for name, clauses in when_clauses.items()
    ]
    date_cols = [table.date_column for table in tables if table in CHILD_TABLES]
    return (
        entries.select(*passthrough_cols, "entry.*", *id_cols)
        .selectExpr(*passthrough_cols, "resource.id AS record_id", *case_exprs)
        .withColumns({name: day_prefix(name) for name in date_cols})
    )


def flatten_records(
    lines: DataFrame, tables: Sequence[Table] = CLINICAL_TABLES
) -> DataFrame:
    """Flatten `payload` into one record per resource for the given tables, without deduplicating.

    Records keep the other input columns and gain `entry_index`. Malformed lines and other resource
    types are dropped. Missing or mistyped fields become null, except that an object or array in a
    string field is kept as a JSON string.
    """
    bundles = decode_bundles(lines, _build_resource_schema(tables))
    return _extract_records(bundles, tables).filter("table_name IS NOT NULL")


def flatten_with_rejects(lines: DataFrame, whole_files: bool = False) -> DataFrame:
    """Flatten all four tables and emit one reject row per malformed payload in a single pass.

    Reject rows have the raw payload in `malformed` and a null `table_name`. Blank lines are dropped.
    With `whole_files`, each payload is an exported document: blank payloads also count as malformed,
    and references may point to the `fullUrl` of an entry in the same document.
    """
    is_malformed = col("bundle").isNull() & (lit(whole_files) | ~is_blank())
    bundles = decode_bundles(lines, _build_resource_schema(CLINICAL_TABLES))
    bundles = bundles.withColumn("malformed", when(is_malformed, col("payload")))
    if whole_files:
        bundles = resolve_local_references(bundles)
    records = _extract_records(bundles, CLINICAL_TABLES, resolved=whole_files)
    return records.filter("table_name IS NOT NULL OR malformed IS NOT NULL")


def select_table_rows(records: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select one table's records with its schema columns, followed by any `extra_cols`."""
    return records.filter(col("table_name") == table.name).select(
        col("record_id").alias(table.key), *table.columns[1:], *extra_cols
    )


def split_into_tables(records: DataFrame, *extra_cols: str) -> dict[str, DataFrame]:
    """Split flattened records into the four clinical tables, keyed by table name."""
    return {
        table.name: select_table_rows(records, table, *extra_cols)
        for table in CLINICAL_TABLES
    }


def malformed_lines(records: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the raw `payload` of each malformed line with the given lineage columns."""
    rejected = records.filter("table_name IS NULL AND malformed IS NOT NULL")
    return rejected.select(*lineage_cols, col("malformed").alias("payload"))


def flatten_table(lines: DataFrame, table: Table) -> DataFrame:
    """Flatten bundle lines into a single table, decoding only the fields it needs."""
    return select_table_rows(flatten_records(lines.select("payload"), [table]), table)


def build_record_index(tables: Tables, *extra_cols: str) -> DataFrame:
    """Union the four tables into an index of table_name, record_id, patient_id and record_date.

    A column in `extra_cols` is null for tables that lack it or use it as their primary key.
    """
    return union_by_name(
        tables[table.name].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("record_id"),
            "patient_id",
            col(table.date_column).alias("record_date"),
            *[name for name in extra_cols if name in tables[table.name].columns[1:]],
        )
        for table in CLINICAL_TABLES
    )
