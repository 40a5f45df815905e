"""Profile and validate raw bundles before they are flattened."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    explode,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from wardlight.functions.dates import day_prefix
from wardlight.functions.text import reference_id
from wardlight.operators.ingest.decode import (
    JSON_OPTIONS,
    decode_bundles,
    is_blank,
    unnest_entries,
)
from wardlight.schemas import CLINICAL_TABLES

QUARANTINED_VERDICTS = ("malformed", "not_bundle", "missing_id")

_DATE_FIELDS = (
    "onsetDateTime: string, period: struct<start: string>, effectiveDateTime: string"
)


def explode_resources(lines: DataFrame) -> DataFrame:
    """Return one row per bundle entry of any type, with the resource's type, id and raw JSON."""
    # VARIANT serializes 7.0 as 7, but precision matters for lab values, so extract objects from the
    # raw JSON. Try a single pass, and fall back to per-entry parsing if an entry is not an object.
    raw_resources = coalesce(
        from_json("payload", "entry array<struct<resource: string>>", JSON_OPTIONS)[
            "entry"
        ]["resource"],
        transform(
            from_json("payload", "entry array<string>", JSON_OPTIONS)["entry"],
            lambda entry: from_json(entry, "resource string", JSON_OPTIONS)["resource"],
        ),
        array(),
    )
    zipped_resources = arrays_zip(
        col("bundle.entry.resource").alias("value"), raw_resources.alias("text")
    )
    entries = unnest_entries(
        decode_bundles(lines.select("line_id", "payload"), "variant"), zipped_resources
    )
    value = col("entry.value")
    is_object = try_variant_get(value, "$", "struct<id: string>").isNotNull()

    def extract_field(name: str) -> Column:
        # Fall back to the raw JSON for resources that exceed the VARIANT size limit.
        fallback = from_json("entry.text", f"{name} string", JSON_OPTIONS)[name]
        return when(value.isNull(), fallback).otherwise(
            try_variant_get(value, f"$.{name}", "string")
        )

    return entries.filter("entry_index IS NOT NULL").select(
        "line_id",
        "entry_index",
        extract_field("resourceType").alias("resource_type"),
        extract_field("id").alias("resource_id"),
        coalesce(
            when(is_object | value.isNull(), col("entry.text")),
            when(~is_variant_null(value), to_json(value)),
        ).alias("resource_json"),
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding a `verdict` and counts of entries and supported resources.

    The verdict is the first match among blank, malformed, not_bundle, empty, missing_id and ok.
    The counts are null unless the line is a bundle.
    """
    supported_types = [table.resource_type for table in CLINICAL_TABLES]
    supported = F.filter(
        "bundle.entry.resource", lambda r: r["resourceType"].isin(supported_types)
    )
    is_bundle = col("bundle.resourceType").eqNullSafe("Bundle")
    n_entries = coalesce(array_size("bundle.entry"), lit(0))
    verdict = (
        when(is_blank(), "blank")
        .when(col("bundle").isNull(), "malformed")
        .when(~is_bundle, "not_bundle")
        .when(n_entries == 0, "empty")
        .when(exists(supported, lambda resource: resource["id"].isNull()), "missing_id")
        .otherwise("ok")
    )
    return decode_bundles(lines, "struct<resourceType: string, id: string>").select(
        *lines.columns,
        verdict.alias("verdict"),
        when(is_bundle, n_entries).alias("n_entries"),
        when(is_bundle, coalesce(array_size(supported), lit(0))).alias("n_supported"),
    )


def bundle_contents(lines: DataFrame) -> DataFrame:
    """Summarize each single-patient bundle: demographics, resource counts by type and care date range.

    The summary is computed within each bundle's row, so it needs no shuffle.
    """
    schema = (
        "struct<resourceType: string, id: string, gender: string, birthDate: string,"
        f" subject: struct<reference: string>, {_DATE_FIELDS}>"
    )

    def filter_by_type(resource_type: str) -> Column:
        return F.filter(
            "resources", lambda resource: resource["resourceType"] == resource_type
        )

    def extract_date(resource: Column) -> Column:
        start = resource["period"]["start"]
        return day_prefix(
            coalesce(resource["onsetDateTime"], start, resource["effectiveDateTime"])
        )

    patient = get(filter_by_type("Patient"), 0)
    subject = get(array_compact("resources.subject.reference"), 0)
    dates = transform("resources", extract_date)
    # Explode a single-element array to drop malformed lines; a filter would parse the JSON twice.
    valid_resources = explode(array_compact(array("bundle.entry.resource"))).alias(
        "resources"
    )
    return (
        decode_bundles(lines, schema)
        .select(valid_resources)
        .select(
            coalesce(patient["id"], regexp_replace(subject, "^Patient/", "")).alias(
                "patient_id"
            ),
            patient["gender"].alias("gender"),
            patient["birthDate"].alias("birth_date"),
            size("resources").alias("n_entries"),
            *[
                size(filter_by_type(t.resource_type)).alias(f"n_{t.name}")
                for t in CLINICAL_TABLES
            ],
            array_min(dates).alias("first_date"),
            array_max(dates).alias("last_date"),
        )
    )


def resource_field_census(lines: DataFrame) -> DataFrame:
    """Count the top-level fields of each resource type by JSON type, with first-seen timestamps.

    No predefined schema is needed, so this reveals schema drift and fields that flattening drops.
    """
    bundles = decode_bundles(
        lines.select("received_at", "payload"), "map<string, variant>"
    )
    resource = col("entry.resource")
    resource_type = try_element_at(resource, lit("resourceType")).try_cast("string")
    fields = (
        unnest_entries(bundles)
        .withColumn("resource_type", resource_type)
        .select(
            "received_at",
            "resource_type",
            explode(resource).alias("field_name", "value"),
        )
        .withColumn("opening", substring(to_json("value"), 1, 1))
    )
    first_char = col("opening")
    json_type = (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )
    return fields.groupBy(
        "resource_type", "field_name", json_type.alias("json_type")
    ).agg(count("*").alias("n_resources"), F.min("received_at").alias("first_seen"))


def _extract_raw_fields(
    lines: DataFrame, resource_schema: str, paths: list[str]
) -> DataFrame:
    entries = unnest_entries(
        decode_bundles(lines.select("line_id", "payload"), resource_schema)
    )
    fields = [
        struct(lit(path).alias("field"), col(f"entry.resource.{path}").alias("written"))
        for path in paths
    ]
    raw_values = entries.select("line_id", "entry_index", inline(array(*fields)))
    return raw_values.filter("written IS NOT NULL")


def trace_references(lines: DataFrame) -> DataFrame:
    """Return each raw subject and encounter reference (`written`) with the id that flattening extracts.

    Use this to trace an orphan record in the flat tables back to its source line and raw reference.
    """
    schema = "struct<subject: struct<reference: string>, encounter: struct<reference: string>>"
    raw_references = _extract_raw_fields(
        lines, schema, ["subject.reference", "encounter.reference"]
    )
    return raw_references.withColumn("target_id", reference_id("written"))


def trace_dates(lines: DataFrame) -> DataFrame:
    """Return each raw clinical datetime (`written`) with the date that flattening truncates it to."""
    paths = ["onsetDateTime", "period.start", "effectiveDateTime"]
    raw_datetimes = _extract_raw_fields(lines, f"struct<{_DATE_FIELDS}>", paths)
    return raw_datetimes.withColumn("day", day_prefix("written"))
