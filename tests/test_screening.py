"""Test that key filters have no false negatives and that sparse joins match standard joins."""

import pytest

from tests.support import LARGE_BATCH_CONF, assert_same_rows
from wardlight.scaling.screening import KeyFilter, key_hash, sparse_join
from wardlight.scaling.skew import HOT_ROWS_SETTING
from wardlight.session import session_settings


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    passed_df, rejected_df = KeyFilter.of(
        spark.range(5000).select(key_hash(["id"]))
    ).split(spark.range(55_000), ["id"])
    assert passed_df.filter("id < 5000").count() == 5000
    assert passed_df.count() == 55_000 - rejected_df.count() < 5500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_standard_join_when_filter_is_over_capacity(spark, how):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id) END AS key"
    )
    lookup_df = spark.range(2500).selectExpr(
        "nullif(string(id % 2400), '0') AS key", "-id AS label"
    )
    with session_settings(spark, {**LARGE_BATCH_CONF, HOT_ROWS_SETTING: "100"}):
        assert_same_rows(
            sparse_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
        )


def test_sparse_join_matches_keys_of_different_types(spark):
    with session_settings(spark, LARGE_BATCH_CONF):
        lookup_df = spark.range(200).selectExpr("int(id) AS id")
        assert (
            sparse_join(spark.range(900), lookup_df, ["id"], "left_semi").count() == 200
        )
