"""Parse bundle JSON against a declared schema and unnest its entries, without a shuffle.

Parsing uses Spark's VARIANT type instead of `from_json`. FHIR reuses field names with different
types (`address` is an array on a Patient and an object on a Location), and a VARIANT cast nulls
only the mismatched field, whereas `from_json` would also drop its siblings. Payloads that exceed
the VARIANT size or string length limit are first split into entries and fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructType

from wardlight.functions.text import reference_id

# Keep the last value of a duplicate key, as most JSON parsers do.
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# Make `from_json` accept strings of any length and reject non-standard JSON.
JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def is_blank() -> Column:
    """Check whether `payload` is null, empty or contains only spaces and tabs."""
    return expr("payload IS NULL OR trim(LEADING ' \t' FROM payload) = ''")


def decode_bundles(lines: DataFrame, resource_schema: str) -> DataFrame:
    """Parse `payload` into a `bundle` column, which is null unless the payload is exactly one JSON object.

    A bundle has `resourceType` and `entry`, an array of `fullUrl` and `resource`. Each resource is
    cast to `resource_schema`.
    """
    lines.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    # Spark's parser ignores content after the first value. To detect it, wrap the payload in an array
    # ending in a sentinel, which is the second of two elements only if there is no trailing content.
    wrapped_json = expr(
        """concat('[', payload, ',{"textLength":', octet_length(payload), '}]')"""
    )
    entry_schema = f"struct<fullUrl: string, resource: {resource_schema}>"
    frame_schema = f"array<struct<resourceType: string, entry: array<{entry_schema}>, textLength: bigint>>"
    has_valid_sentinel = (
        "size(frame) = 2 AND get(frame, 1).textLength = octet_length(payload)"
    )
    parsed_frame = try_variant_get(try_parse_json(wrapped_json), "$", frame_schema)
    return (
        lines.withColumn(
            "frame",
            coalesce(parsed_frame, _decode_per_field(wrapped_json, entry_schema)),
        )
        .withColumn("bundle", when(expr(has_valid_sentinel), get("frame", 0)))
        .drop("frame")
    )


def _decode_per_field(wrapped_json: Column, entry_schema: str) -> Column:
    """Parse and cast each schema field as a separate VARIANT, skipping other fields such as attachments."""
    resource_schema = DataType.fromDDL(entry_schema)["resource"].dataType
    resource_ddl = resource_schema.simpleString()
    if isinstance(resource_schema, StructType):
        resource_ddl = (
            f"struct<{', '.join(f'{name}: variant' for name in resource_schema.names)}>"
        )

    def decode_entry(entry_json: Column) -> Column:
        return from_json(
            entry_json, f"fullUrl variant, resource {resource_ddl}", JSON_OPTIONS
        ).try_cast(entry_schema)

    def decode_entries(bundle: Column) -> Column:
        entries = from_json(bundle["entry"], "array<string>", JSON_OPTIONS)
        return bundle.withField("entry", transform(entries, decode_entry))

    def decode_if_valid(parsed: Column) -> Column:
        return when(
            parsed["broken"].isNull(), transform(parsed["frame"], decode_entries)
        )

    # `from_json` tolerates syntax errors and reports them only in a top-level object's corrupt record field.
    envelope_schema = "frame array<struct<resourceType: string, entry: string, textLength: bigint>>, broken string"
    envelope_json = concat(lit('{"frame":'), wrapped_json, lit("}"))
    parsed = from_json(
        envelope_json,
        envelope_schema,
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
    )
    # Pass the result as a lambda argument so the JSON is parsed only once for both fields.
    return transform(array(parsed), decode_if_valid)[0]


def unnest_entries(
    bundles: DataFrame, entries: Column | str = "bundle.entry"
) -> DataFrame:
    """Return one row per `entry` with its `entry_index`; an empty bundle yields one row with both null.

    The outer explode also stops the optimizer from inferring a filter that would parse the JSON twice.
    """
    passthrough_cols = [
        name for name in bundles.columns if name not in ("payload", "bundle")
    ]
    return bundles.select(
        *passthrough_cols, posexplode_outer(entries).alias("entry_index", "entry")
    )


def resolve_local_references(bundles: DataFrame) -> DataFrame:
    """Resolve each decoded bundle entry's references into `subjectId` and `encounterId`.

    A reference that matches a `fullUrl` resolves to the first matching entry's resource. The lookup
    is a binary search within the bundle's row, so it needs no shuffle and scales to large bundles.
    """
    url_lookup = transform(
        "bundle.entry",
        lambda entry, index: struct(
            entry["fullUrl"].alias("url"),
            index.alias("index"),
            entry["resource"]["id"].alias("id"),
        ),
    )
    strides = expr(
        "transform(sequence(int(log2(size(targets) + 1)), 0), k -> shiftleft(1, k))"
    )

    def resolve(reference: Column) -> Column:
        def advance_lower_bound(lower_bound: Column, stride: Column) -> Column:
            is_before_target = (
                get("targets", lower_bound + stride - 1)["url"] < reference
            )
            return when(is_before_target, lower_bound + stride).otherwise(lower_bound)

        def get_target_id(lower_bound: Column) -> Column:
            target = get("targets", lower_bound)
            return when(target["url"] == reference, target["id"]).otherwise(
                reference_id(reference)
            )

        return aggregate("strides", lit(0), advance_lower_bound, get_target_id)

    def add_reference_ids(entry: Column) -> Column:
        resource = entry["resource"]
        return struct(
            resource.alias("resource"),
            resolve(resource["subject"]["reference"]).alias("subjectId"),
            resolve(resource["encounter"]["reference"]).alias("encounterId"),
        )

    resolved = col("bundle").withField(
        "entry", transform("bundle.entry", add_reference_ids)
    )
    return (
        bundles.withColumn(
            "targets", sort_array(F.filter(url_lookup, lambda x: x["url"].isNotNull()))
        )
        .withColumn("strides", strides)
        .withColumn("bundle", resolved)
        .drop("targets", "strides")
    )
