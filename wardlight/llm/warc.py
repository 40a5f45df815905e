"""Parse WARC records into columns and canonicalize URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    unhex,
    upper,
    when,
)

# Query parameters that only track visits and do not affect page content.
TRACKING_PARAMETERS = ("utm_[a-z]+", "gclid", "fbclid", "msclkid")

_HEADER_TERMINATOR = "\r\n\r\n"
_HEADER_FIELD_PATTERN = r"\n([^\s:]+):[ \t]*([^\r]*[^\r \t]|)"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
)


def parse_records(raw_records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse the bytes of one uncompressed WARC record per row into its fields.

    Returns (record_id, warc_type, target_uri, warc_date, profile, payload_digest, truncated, status,
    headers, payload). `headers` lists the HTTP headers as (name, value) in their original order. Missing
    fields are null, and a record shorter than its declared Content-Length is marked as truncated.
    """
    record = col(record_column).cast("binary")
    with_header = raw_records.select(
        record.alias("record"), _extract_header_block(record).alias("warc")
    )
    block_start = octet_length("warc") + len(_HEADER_TERMINATOR)
    content_length = _extract_warc_field("content-length").try_cast("int")
    blocks = with_header.select(
        "warc",
        substr(
            "record", block_start + 1, coalesce(content_length, length("record"))
        ).alias("block"),
        coalesce(length("record") - block_start < content_length, lit(False)).alias(
            "cut_short"
        ),
    ).withColumn(
        "http",
        when(
            col("block").cast("string").startswith("HTTP/"),
            _extract_header_block(col("block")),
        ),
    )
    payload = substr(
        "block", coalesce(octet_length("http") + len(_HEADER_TERMINATOR), lit(0)) + 1
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the record for each field.
    parts = blocks.select(
        inline(array(struct("warc", "http", "cut_short", payload.alias("payload"))))
    )
    return parts.select(
        _extract_warc_field("warc-record-id").alias("record_id"),
        lower(_extract_warc_field("warc-type")).alias("warc_type"),
        _extract_warc_field("warc-target-uri").alias("target_uri"),
        try_to_timestamp(_extract_warc_field("warc-date")).alias("warc_date"),
        _extract_warc_field("warc-profile").alias("profile"),
        _extract_warc_field("warc-payload-digest").alias("payload_digest"),
        (_extract_warc_field("warc-truncated").isNotNull() | col("cut_short")).alias(
            "truncated"
        ),
        regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _parse_header_fields(col("http")).alias("headers"),
        "payload",
    )


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching `name` case-insensitively. `name` must be lowercase."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lowercases the scheme and host. Removes userinfo, default port, fragment, dot segments, unnecessary
    percent-encoding and tracking parameters, and sorts the remaining query parameters.
    """
    scheme, host, path, query = (
        regexp_extract(btrim(url, lit("<> \t")), _URL_PATTERN, i) for i in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat_ws("://", scheme, host)),
        r"^(http://.*):80$|^(https://.*):443$",
        "$1$2",
    )
    tracking_pattern = f"(?i)^({'|'.join(TRACKING_PARAMETERS)})(=|$)"
    parameters = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda pair: (pair != "") & ~pair.rlike(tracking_pattern),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        host != "",
        concat_ws(
            "?",
            concat(origin, _remove_dot_segments(_normalize_percent_encoding(path))),
            query,
        ),
    )


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), _HEADER_TERMINATOR, 1)


def _extract_warc_field(name: str) -> Column:
    return btrim(
        get(regexp_extract_all("warc", lit(rf"\n(?i:{name}):([^\r]*)")), 0), lit(" \t")
    )


def _parse_header_fields(block: Column) -> Column:
    """Parse the `name: value` lines after a header block's start line, unfolding continuation lines."""
    unfolded = regexp_replace(block, r"\r\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    return arrays_zip(names.alias("name"), values.alias("value"))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_code = substring(chunk, 2, 2)
        suffix = substr(chunk, lit(4))
        is_unreserved = hex_code.rlike("(?i)2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e")
        normalized = when(is_unreserved, unhex(hex_code).cast("string")).otherwise(
            concat(lit("%"), upper(hex_code))
        )
        return when(
            chunk.rlike(r"^%\p{XDigit}{2}"), concat(normalized, suffix)
        ).otherwise(chunk)

    chunks = regexp_extract_all(text, lit("%[^%]*|[^%]+"), 0)
    return array_join(transform(chunks, normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"(^|/\.\.?)$", "$1/"), lit("/[^/]*"), 0
    )
    return aggregate(segments, lit(""), resolve_segment)
