"""Healthcare utilization: an aggregate cube for dashboards and patient percentile ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, grouping_id

from wardlight.functions.dates import year_prefix
from wardlight.operators.population.cohorts import get_demographics
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import join_small_table


def utilization_cube(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Build a cube of encounter and exact distinct patient counts by year, class, gender and race.

    `rolled_up` is a bitmask of the rolled-up dimensions: year = 8, class = 4, gender = 2, race = 1.

    A patient has one gender and race, so distinct patient counts are additive across those two.
    Only year and class are expanded per patient, giving a 4x row expansion instead of a plain
    cube's 16x.
    """
    encounter_dims = ["year", "encounter_class"]
    patient_dims = ["gender", "race"]
    encounter_counts = (
        encounters.groupBy(
            "patient_id",
            year_prefix("encounter_start").alias("year"),
            "encounter_class",
        )
        .count()
        .join(
            get_demographics(patients).select("patient_id", *patient_dims),
            "patient_id",
            "left",
        )
    )
    grouping_sets = [
        [*patient_dims, *dims]
        for dims in (encounter_dims, encounter_dims[:1], encounter_dims[1:], [])
    ]
    partial_cube = encounter_counts.groupingSets(
        grouping_sets, *patient_dims, *encounter_dims
    ).agg(
        grouping_id().alias("period_rollup"),
        F.sum("count").alias("n_encounters"),
        count_distinct("patient_id").alias("n_patients"),
    )
    fixed_cols = [*encounter_dims, "period_rollup"]
    grouping_sets = [
        [*fixed_cols, *dims]
        for dims in (patient_dims, patient_dims[:1], patient_dims[1:], [])
    ]
    cube = partial_cube.groupingSets(grouping_sets, *fixed_cols, *patient_dims).agg(
        grouping_id().alias("person_rollup"),
        F.sum("n_encounters").alias("n_encounters"),
        F.sum("n_patients").alias("n_patients"),
    )
    rolled_up = expr("int(period_rollup * 4 + person_rollup) AS rolled_up")
    return cube.select(
        *encounter_dims, *patient_dims, rolled_up, "n_encounters", "n_patients"
    )


def utilization_rank(encounters: DataFrame) -> DataFrame:
    """Compute the encounter count, percentile rank and top-decile flag per patient and year.

    `share_below` is the fraction of patients with fewer encounters. It is computed from a histogram
    of the counts, which gives exact results without sorting the patients.
    """
    encounter_counts = materialize(
        encounters.filter("patient_id IS NOT NULL AND encounter_start IS NOT NULL")
        .groupBy("patient_id", year_prefix("encounter_start").alias("year"))
        .agg(count("*").alias("n_encounters"))
    )
    year_window = Window.partitionBy("year")
    n_below = F.sum("count").over(year_window.orderBy("n_encounters")) - col("count")
    percentile_ranks = materialize(
        encounter_counts.groupBy("year", "n_encounters")
        .count()
        .select(
            "year",
            "n_encounters",
            (n_below / F.sum("count").over(year_window)).alias("share_below"),
        )
    )
    return (
        join_small_table(encounter_counts, percentile_ranks, ["year", "n_encounters"])
        .select("patient_id", "year", "n_encounters", "share_below")
        .withColumn("top_tenth", col("share_below") >= 0.9)
    )
