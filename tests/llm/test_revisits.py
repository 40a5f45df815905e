"""Tests for resolving WARC revisit records to their responses. All records and hosts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import col, lit

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows
from wardlight.llm.revisits import resolve_revisits
from wardlight.llm.warc import canonicalize_url, parse_records


def make_warc_record(record_id, url, minute, status, *headers, payload=b"", warc=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Made Up", *headers, "", ""]).encode() + payload
    )
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        *[f"WARC-Target-URI: {url}"] * (url is not None),
        *([] if minute is None else [f"WARC-Date: 2025-01-01T00:{minute:02d}:00Z"]),
        *warc,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_and_resolve_revisits(spark, records):
    raw_df = spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))
    parsed_df = with_conflicting_columns(parse_records(raw_df))
    return resolve_revisits(parsed_df.withColumns({"url": lit(1), "content": lit(2)}))


def test_canonicalizes_url_variants(spark):
    cases = {
        "<HTTP://User@Example.ORG:80>": "http://example.org/",
        "https://example.org:443/a/./b/../C?z=1&utm_source=x&a=2#top": "https://example.org/a/C?a=2&z=1",
        "https://example.org:80/%7euser/%2f%c3%a9/..": "https://example.org:80/~user/",
        "http://example.org/../%2f%zz%?": "http://example.org/%2F%zz%",
        "not a url": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(cases)}))
    assert_same_rows(
        urls_df.select("url", canonicalize_url(col("url")).alias("plain")),
        list(cases.items()),
    )


def test_validators_determine_revisit_outcome(spark):
    monday = "Last-Modified: Mon, 30 Dec 2024 00:00:00 GMT"
    friday = "Last-Modified: Fri, 27 Dec 2024 00:00:00 GMT"
    cases = [
        (['ETag: "a"', monday], ['etag: "a"', friday], "resolved"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "validator_mismatch"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        (['ETag: "a"'], [monday], "unverifiable"),
        ([], [], "resolved"),
    ]
    records = [
        make_warc_record(
            "stored",
            "http://digest.example",
            1,
            200,
            'ETag: "a"',
            warc=["WARC-Payload-Digest: sha1:A"],
        ),
        make_warc_record(
            "digest",
            "http://digest.example",
            2,
            304,
            'ETag: "a"',
            warc=["WARC-Payload-Digest: sha1:B"],
        ),
    ]
    for i, (response_headers, revisit_headers, _) in enumerate(cases):
        records += [
            make_warc_record(
                "stored",
                f"http://{i}.example",
                1,
                200,
                *response_headers,
                payload=b"page",
            )
        ]
        records += [
            make_warc_record(i, f"http://{i}.example/#again", 2, 304, *revisit_headers)
        ]
    expected = [
        (str(i), outcome, b"page" if outcome == "resolved" else None)
        for i, (*_, outcome) in enumerate(cases)
    ]
    actual_df = parse_and_resolve_revisits(spark, records).select(
        "record_id", "outcome", "payload"
    )
    assert_same_rows(actual_df, [*expected, ("digest", "validator_mismatch", None)])


def test_merges_allowed_headers_and_preserves_payload_bytes(spark):
    payload = b"\xff\x00\r\n\r\n\xe9" * 300_000
    stored = [
        "Content-Length: 9",
        "Set-Cookie: a=1",
        "set-cookie: b=2",
        "X-Hop: old",
        "X-Title: é\r\n  folded",
    ]
    updates = [
        "Content-Length: 0",
        "SET-COOKIE: c=3",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    url = "http://a.example"
    records = [
        make_warc_record("r", url, 1, 200, *stored, payload=payload),
        make_warc_record("v", url, 2, 304, *updates),
    ]
    (row,) = parse_and_resolve_revisits(spark, records).collect()
    assert row.payload == payload
    assert [": ".join(field) for field in row.headers] == [
        "Content-Length: 9",
        "X-Hop: old",
        "X-Title: é folded",
        "SET-COOKIE: c=3",
        "Age: 5",
    ]


def test_matches_only_complete_earlier_responses(spark):
    url = "http://a.example"
    records = [
        make_warc_record("whole", url, 1, 200),
        make_warc_record("error", url, 2, 500),
        make_warc_record("truncated", url, 3, 200, warc=["WARC-Truncated: length"]),
        make_warc_record("cut off on purpose", url, 4, 200, payload=b"x" * 50)[:-20],
        make_warc_record("undated", url, None, 200),
        make_warc_record("nameless", None, 1, 200),
        make_warc_record("same instant", url, 5, 200),
        *[make_warc_record("twice", url, 5, 304)] * 2,
        make_warc_record("no date", url, None, 304),
        make_warc_record("no url", None, 5, 304),
        None,
        b"",
        b"\xff no record",
    ]
    assert_same_rows(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "response_id", "payload"
        ),
        [
            *[("twice", "whole", b"")] * 2,
            ("no date", None, None),
            ("no url", None, None),
        ],
    )


def test_hot_url_skew_handling_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(1)
    hosts = ["hot"] * 20 + [f"h{i}" for i in range(20)]
    events = [
        (
            f"{i:03d}",
            rng.choice(hosts),
            rng.randrange(60),
            rng.choice([200] + [304] * 12),
        )
        for i in range(600)
    ]
    records = [
        make_warc_record(
            record_id, f"http://{host}.example", *args, payload=record_id.encode()
        )
        for record_id, host, *args in events
    ]
    expected = []
    for record_id, host, minute, status in events:
        candidates = [
            (ts, other_id)
            for other_id, other_host, ts, code in events
            if (other_host, code) == (host, 200) and ts < minute
        ]
        if status == 304:
            expected.append(
                (record_id, max(candidates)[1].encode() if candidates else None)
            )
    duplicates = [record for record in records if b" 200 " in record]
    assert_same_rows(
        parse_and_resolve_revisits(spark, records + duplicates).select(
            "record_id", "payload"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).isEmpty()
