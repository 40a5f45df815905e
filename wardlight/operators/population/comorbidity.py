"""Comorbidity analysis: co-occurring diagnosis pairs and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    size,
    sort_array,
    when,
)

from wardlight.functions.frames import create_literal_df
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import join_small_table

_CODES_PER_TAIL = 64


def _get_distinct_diagnoses(conditions: DataFrame) -> DataFrame:
    """Return distinct (patient_id, code) rows, materialized because every downstream step reads them."""
    diagnoses = conditions.selectExpr("patient_id", "snomed_code AS code")
    return materialize(
        diagnoses.filter("patient_id IS NOT NULL AND code IS NOT NULL").distinct()
    )


def _get_frequent_codes(diagnoses: DataFrame, min_patients: int) -> DataFrame:
    counts = diagnoses.groupBy("code").agg(count("*").alias("n"))
    return counts.filter(col("n") >= min_patients)


def _collect_code_sets(diagnoses: DataFrame, frequent_codes: DataFrame) -> DataFrame:
    """Collect each patient's sorted `codes`, restricted to `frequent_codes` to bound the array size."""
    return (
        join_small_table(
            diagnoses, frequent_codes.select("code"), ["code"], "left_semi"
        )
        .groupBy("patient_id")
        .agg(sort_array(collect_list("code")).alias("codes"))
    )


def comorbidity_pairs(conditions: DataFrame, min_patients: int = 3) -> DataFrame:
    """Return code pairs shared by at least `min_patients` patients, with their lift.

    To avoid a self-join, identical code sets are merged into one weighted set whose pairs are counted
    within a task, so only partial sums per pair are shuffled. The patients with the most codes, such
    as a placeholder id for unidentified patients, are never exploded: a qualifying pair must also
    occur outside any `min_patients - 1` patients, so they are only checked for pairs found elsewhere.
    """
    diagnoses = _get_distinct_diagnoses(conditions)
    codes_per_patient = (
        diagnoses.groupBy("patient_id").count().orderBy(desc("count"), "patient_id")
    )
    is_top_patient = col("patient_id").isin(
        [row.patient_id for row in codes_per_patient.take(min_patients - 1)]
    )
    frequent_codes = materialize(
        diagnoses.groupBy("code")
        .agg(
            count("*").alias("n"),
            collect_list(when(is_top_patient, col("patient_id"))).alias("wide"),
        )
        .filter(col("n") >= min_patients)
    )
    # Split each long array into suffixes (`tail`) that each generate pairs for their leading codes only,
    # so the shuffle that merges identical sets also spreads a large set across tasks.
    pairs = (
        _collect_code_sets(diagnoses.filter(~is_top_patient), frequent_codes)
        .selectExpr(
            "codes", f"explode(sequence(1, size(codes), {_CODES_PER_TAIL})) AS start"
        )
        .groupBy(expr("slice(codes, start, size(codes)) AS tail"))
        .count()
        .selectExpr(
            "*", f"posexplode(slice(tail, 1, {_CODES_PER_TAIL})) AS (position, code_a)"
        )
        .selectExpr(
            "code_a",
            "explode(slice(tail, position + 2, size(tail))) AS code_b",
            "count",
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("n_narrow"))
    )
    for side in "ab":
        pairs = pairs.join(
            frequent_codes.toDF(*[f"{name}_{side}" for name in frequent_codes.columns]),
            f"code_{side}",
        )
    total_patients = diagnoses.agg(count_distinct("patient_id")).scalar()
    return (
        pairs.withColumn(
            "n_both", expr("n_narrow + size(array_intersect(wide_a, wide_b))")
        )
        .filter(col("n_both") >= min_patients)
        .select("code_a", "code_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift", expr("double(n_both)") * total_patients / expr("double(n_a) * n_b")
        )
    )


def frequent_condition_sets(
    conditions: DataFrame,
    min_patients: int = 3,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Mine frequent itemsets of two or more diagnosis codes using parallel FP-growth."""
    diagnoses = _get_distinct_diagnoses(conditions)
    total_patients = diagnoses.select("patient_id").distinct().count()
    min_count = max(min_patients, math.ceil(total_patients * min_support))
    frequent_codes = materialize(_get_frequent_codes(diagnoses, min_count))
    code_sets = materialize(
        _collect_code_sets(diagnoses, frequent_codes)
        .filter("size(codes) > 1")
        .select("codes")
    )
    n_sets = code_sets.count()
    if n_sets < min_count:
        schema = "codes: string, n_codes: int, n_patients: bigint"
        return create_literal_df(conditions.sparkSession, [], schema)
    # FPGrowth takes a fraction and rounds the count up; subtracting 0.5 makes it exactly `min_count`.
    fp_growth = FPGrowth(itemsCol="codes", minSupport=(min_count - 0.5) / n_sets)
    return (
        fp_growth.fit(code_sets)
        .freqItemsets.filter("size(items) > 1")
        .select(
            array_join(sort_array("items"), "+").alias("codes"),
            size("items").alias("n_codes"),
            col("freq").alias("n_patients"),
        )
    )
