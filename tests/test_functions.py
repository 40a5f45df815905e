"""Fuzz tests comparing date and JSON validation with Python's parsers on thousands of corrupted strings."""

import json
import random
from datetime import date

import pyarrow as pa
from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_bundle_json
from wardlight.functions.dates import to_utc_date, try_parse_date
from wardlight.operators.ingest.decode import decode_bundles


def generate_corrupted_strings(originals, alphabet, count):
    rng, samples = random.Random(5), set(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
            )
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        samples.add(text)
    return sorted(samples)


def test_try_parse_date_accepts_only_canonical_iso_dates(spark):
    def get_expected_date(text):
        try:
            return text if date.fromisoformat(text).isoformat() == text else None
        except ValueError:
            return None

    samples = generate_corrupted_strings(
        ["2020-02-29", "1900-02-28", "0001-12-31", "1582-10-10"], "01239-+ T\n٣", 4000
    )
    dates_df = spark.createDataFrame(pa.table({"text": samples})).select(
        "text", try_parse_date("text").cast("string")
    )
    assert_same_rows(dates_df, [(text, get_expected_date(text)) for text in samples])


def test_decode_bundles_requires_exactly_one_json_object_per_line(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    resource = {"id": 'é"\\', "n": -10.5e3, "flags": [True, None, 0]}
    tokens = [*"{}[],:\"'\\ \t0.e-/x\x00 ", "{}", ",{}", "//"]
    samples = generate_corrupted_strings(
        [make_bundle_json(resource), json.dumps(resource), '{"textLength":1}'],
        tokens,
        8000,
    )
    decoded_df = decode_bundles(
        spark.createDataFrame(pa.table({"payload": samples})), "variant"
    )
    validity_df = decoded_df.select("payload", col("bundle").isNotNull())
    assert_same_rows(validity_df, [(text, is_json_object(text)) for text in samples])


def test_to_utc_date_ignores_session_time_zone(spark, as_on_a_cluster):
    timestamps_df = spark.range(-1, 1).selectExpr("timestamp_micros(id) AS at")
    assert_same_rows(
        timestamps_df.select(to_utc_date("at")),
        [(date(1969, 12, 31),), (date(1970, 1, 1),)],
    )
