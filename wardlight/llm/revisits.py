"""Resolve a crawl's not-modified revisit records to their original content.

A crawler that receives "304 Not Modified" stores no payload. The content comes from the latest earlier
full response for the same URL, provided that the validators match. Validation and header merging
follow RFC 9111, sections 4.3.4 and 3.2.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    last,
    lit,
    lower,
    max_by,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wardlight.llm.warc import canonicalize_url, get_header
from wardlight.scaling.ordering import ordered_window
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import skew_join

# Headers that a revisit must not update: hop-by-hop headers and those that the payload depends on.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


@dataclass(frozen=True)
class _LastNonNull:
    """Forward-fill measure for `ordered_window`: a column's last non-null value up to the current row."""

    column: str

    def summary(self, order_by: Sequence[str]) -> Column:
        return max_by(
            self.column, when(col(self.column).isNotNull(), struct(*order_by))
        )

    def within(self, window: WindowSpec) -> Column:
        return last(self.column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def handed_over(self, summary_column: str, slice_window: WindowSpec) -> Column:
        return last(summary_column, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def across(self, window: WindowSpec, carry_in: Column) -> Column:
        return coalesce(self.within(window), carry_in)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve not-modified revisits in records with the `parse_records` schema, one row per revisit.

    Returns (record_id, url, warc_date, outcome, response_id, response_date, headers, payload). Each
    revisit is matched to the latest strictly earlier response with status 200 and a complete payload.
    Ties on date go to the greatest record id. The outcome is one of:

    - `resolved`: the validators match, or neither side has any. Only these rows have a payload and
      the response's headers as updated by the revisit.
    - `validator_mismatch`: the payload digests or ETags differ. Last-Modified is the fallback for ETags.
    - `unverifiable`: validators exist, but none is present on both sides.
    - `no_earlier_response`: no response was found, or the revisit has no URL or no date.

    Duplicate revisits are preserved, and duplicate responses cause no fan-out. Other records and
    columns are dropped. Skewed URLs and payloads are spread across multiple tasks.
    """
    is_full_response = expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE AND payload IS NOT NULL"
    )
    is_revisit = expr(
        "warc_type IN ('revisit', 'response') AND status = 304"
        " OR warc_type = 'revisit' AND profile LIKE '%/server-not-modified'"
    )
    content_hash = unhex(sha2("payload", 256)).alias("content")
    headers = coalesce("headers", array()).alias("headers")
    metadata = struct("record_id", "warc_date", "payload_digest", headers, content_hash)
    # The as-of join shuffles only metadata. Payloads are joined back once the responses are matched.
    events = materialize(
        records.filter(is_full_response | is_revisit).select(
            canonicalize_url(col("target_uri")).alias("url"),
            "warc_date",
            when(is_revisit, metadata).alias("revisit"),
            when(is_full_response, metadata).alias("offered"),
        )
    ).filter("revisit IS NOT NULL OR url IS NOT NULL AND warc_date IS NOT NULL")
    # Nulls sort first, so a revisit precedes any response with the same timestamp.
    paired_df = ordered_window(
        events,
        ["url"],
        ["warc_date", "offered", "revisit"],
        {"response": _LastNonNull("offered")},
    )
    is_resolved = col("outcome") == "resolved"
    classified_df = materialize(
        paired_df.filter("revisit IS NOT NULL")
        .withColumn("outcome", _classify_outcome())
        .select(
            "revisit.record_id",
            "url",
            "warc_date",
            "outcome",
            col("response.record_id").alias("response_id"),
            col("response.warc_date").alias("response_date"),
            when(is_resolved, _merge_headers()).alias("headers"),
            when(is_resolved, col("response.content")).alias("content"),
        )
    )
    payloads = (
        records.filter(is_full_response)
        .select(content_hash, "payload")
        .dropDuplicates(["content"])
    )
    resolved_df = skew_join(classified_df.filter(is_resolved), payloads, ["content"])
    return resolved_df.unionByName(
        classified_df.filter(~is_resolved), allowMissingColumns=True
    ).drop("content")


def _classify_outcome() -> Column:
    (etag, stored_etag), (last_modified, stored_last_modified) = (
        [get_header(f"{side}.headers", name) for side in ("revisit", "response")]
        for name in ("etag", "last-modified")
    )
    # A strong ETag matches only the same strong ETag. A weak ETag matches either form.
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    digest_matches = lower("revisit.payload_digest") == lower("response.payload_digest")
    validators_match = coalesce(
        etag_matches, last_modified == stored_last_modified, digest_matches
    )
    return (
        when(col("response").isNull(), "no_earlier_response")
        .when(~validators_match | ~digest_matches, "validator_mismatch")
        .when(
            validators_match
            | coalesce(etag, stored_etag, last_modified, stored_last_modified).isNull(),
            "resolved",
        )
        .otherwise("unverifiable")
    )


def _merge_headers() -> Column:
    """Return the response headers that are not overridden, followed by the revisit's permitted updates."""
    connection_options = split(
        lower(coalesce(get_header("revisit.headers", "connection"), lit(""))),
        r"\s*,\s*",
    )
    protected_names = concat(
        array(*map(lit, NON_UPDATABLE_HEADERS)), connection_options
    )
    updates = F.filter(
        "revisit.headers",
        lambda header: ~array_contains(protected_names, lower(header["name"])),
    )
    updated_names = transform(updates, lambda header: lower(header["name"]))
    retained_headers = F.filter(
        "response.headers",
        lambda header: ~array_contains(updated_names, lower(header["name"])),
    )
    return concat(retained_headers, updates)
