"""Standard population health metrics.

Inputs are used as stored: duplicates are counted, labels are matched exactly, and the year is the
first four characters of a date. Totals are computed as scalar subqueries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile,
    try_divide,
    when,
)

from wardlight.functions.dates import year_prefix
from wardlight.functions.frames import alias_columns, union_by_name
from wardlight.functions.numbers import (
    DECIMAL_COUNT_TYPE,
    nan_to_null,
    rounded_percent,
    rounded_ratio,
    total,
)
from wardlight.operators.population.cohorts import flag_diabetic
from wardlight.scaling.skew import NO_HOT_KEYS, skew_join
from wardlight.vocabulary import A1C, ENCOUNTER_CLASSES, GLUCOSE


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _apply_limit(sorted_df: DataFrame, limit: int | None) -> DataFrame:
    return sorted_df if limit is None else sorted_df.limit(limit)


def _get_dated_encounters(encounters: DataFrame) -> DataFrame:
    """Project dated encounters to the columns of `encounter_volume_by_year`, each with a count of 1."""
    return encounters.filter("encounter_start IS NOT NULL").select(
        year_prefix("encounter_start").alias("year"),
        "encounter_class",
        lit(1).alias("encounter_count"),
    )


def _sum_encounter_counts(class_filter: Column) -> Column:
    return total(when(class_filter, col("encounter_count")))


def encounters_per_patient(encounters: DataFrame) -> DataFrame:
    """Count rows as `n_encounters` for each patient id present in `encounters`."""
    return encounters.groupBy("patient_id").agg(count("*").alias("n_encounters"))


def condition_prevalence(
    conditions: DataFrame, patients: DataFrame, limit: int | None = 10
) -> DataFrame:
    """Rank diagnosis labels by distinct affected patients, with their percentage of all patient rows."""
    prevalence_pct = rounded_percent(col("patients_affected"), _row_count(patients), 1)
    prevalence = (
        conditions.filter("condition_display IS NOT NULL")
        .groupBy("condition_display")
        .agg(count_distinct("patient_id").alias("patients_affected"))
        .withColumn("prevalence_pct", prevalence_pct)
    )
    return get_top_conditions(prevalence, limit)


def get_top_conditions(prevalence: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top `limit` rows of a full `condition_prevalence` result, most prevalent first."""
    return _apply_limit(
        prevalence.orderBy(desc("patients_affected"), "condition_display"), limit
    )


def encounter_volume_by_year(encounters: DataFrame) -> DataFrame:
    """Count dated encounters per year and class, ordered by year and descending count."""
    return (
        _get_dated_encounters(encounters)
        .groupBy("year", "encounter_class")
        .agg(count("*").alias("encounter_count"))
        .orderBy("year", desc("encounter_count"), "encounter_class")
    )


def encounter_volume_pivot(
    encounters: DataFrame, classes: Sequence[str] | None = ENCOUNTER_CLASSES
) -> DataFrame:
    """Pivot encounter counts by year and class, excluding rows with a null date or class.

    Unlisted classes are summed into `other_classes`. With `classes=None`, an extra pass finds
    the distinct classes and creates a column for each.
    """
    return pivot_volumes(_get_dated_encounters(encounters), classes)


def pivot_volumes(
    volumes: DataFrame, classes: Sequence[str] | None = ENCOUNTER_CLASSES
) -> DataFrame:
    """Compute `encounter_volume_pivot` from the output of `encounter_volume_by_year`."""
    by_year = volumes.filter("encounter_class IS NOT NULL").groupBy("year")
    if classes is None:
        return (
            by_year.pivot("encounter_class")
            .sum("encounter_count")
            .fillna(0)
            .orderBy("year")
        )
    encounter_class = col("encounter_class")
    class_counts = {
        name: _sum_encounter_counts(encounter_class == name) for name in classes
    }
    return by_year.agg(
        *alias_columns(
            **class_counts,
            other_classes=_sum_encounter_counts(~encounter_class.isin(list(classes)))
        )
    ).orderBy("year")


def labs_by_cohort(
    observations: DataFrame,
    conditions: DataFrame,
    labels: Sequence[str] = (A1C.label, GLUCOSE.label),
) -> DataFrame:
    """Average lab values for patients with and without diabetes. `n` includes rows with missing values."""
    value = nan_to_null("value")
    per_patient = (
        observations.filter(col("lab_display").isin(list(labels)))
        .groupBy("patient_id", "lab_display", "unit")
        .agg(
            *alias_columns(n=count("*"), n_values=count(value), value_sum=F.sum(value))
        )
    )
    cohort_label = when(col("is_diabetic") == 1, "Diabetic").otherwise("Non-diabetic")
    mean = try_divide(F.sum("value_sum"), F.sum("n_values"))
    return (
        flag_diabetic(per_patient, conditions, NO_HOT_KEYS)
        .groupBy(cohort_label.alias("group_"), "lab_display", "unit")
        .agg(F.round(mean, 2).alias("avg_value"), F.sum("n").alias("n"))
        .select("group_", "lab_display", "avg_value", "unit", "n")
        .orderBy("lab_display", "group_", "unit")
    )


def encounter_rate_by_condition(
    conditions: DataFrame, encounters: DataFrame, limit: int | None = 8
) -> DataFrame:
    """Rank diagnosis labels by mean number of encounters per patient.

    The mean is over diagnosis rows, so a patient diagnosed twice counts twice. Patients without
    encounters are excluded.
    """
    diagnoses = conditions.filter("patient_id IS NOT NULL").select(
        "patient_id", "condition_display"
    )
    mean = rounded_ratio(
        F.sum(col("n_encounters").cast(DECIMAL_COUNT_TYPE)), count("*"), 2
    )
    ranked = (
        skew_join(
            diagnoses, encounters_per_patient(encounters), ["patient_id"], "inner"
        )
        .groupBy("condition_display")
        .agg(mean.alias("avg_encounters_per_patient"))
        .orderBy(desc("avg_encounters_per_patient"), "condition_display")
    )
    return _apply_limit(ranked, limit)


def demographic_breakdown(patients: DataFrame) -> DataFrame:
    """Count patient rows per race and gender with their percentage of all rows, largest group first."""
    return (
        patients.groupBy("race", "gender")
        .agg(count("*").alias("n"))
        .withColumn("pct", rounded_percent(col("n"), _row_count(patients), 1))
        .orderBy(desc("n"), "race", "gender")
    )


def emergency_rate_by_year(encounters: DataFrame) -> DataFrame:
    """Compute emergency visits as a percentage of dated encounters per year."""
    return emergency_rates(_get_dated_encounters(encounters))


def emergency_rates(volumes: DataFrame) -> DataFrame:
    """Compute `emergency_rate_by_year` from the output of `encounter_volume_by_year`."""
    is_emergency = col("encounter_class") == "emergency"
    return (
        volumes.groupBy("year")
        .agg(
            *alias_columns(
                ed_visits=_sum_encounter_counts(is_emergency),
                total_encounters=total("encounter_count"),
            )
        )
        .withColumn(
            "ed_rate_pct", rounded_percent(col("ed_visits"), col("total_encounters"), 1)
        )
        .orderBy("year")
    )


def cohort_a1c_stats(observations: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one row with a cohort's mean, minimum and maximum A1c and its number of tested patients.

    `cohort` contains distinct patient ids, as returned by `diabetes_cohort`.
    """
    value = nan_to_null("value")
    per_patient = (
        observations.filter(col("loinc_code") == A1C.code)
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                n=count(value),
                value_sum=F.sum(value),
                low=F.min(value),
                high=F.max(value),
            )
        )
    )
    return per_patient.join(cohort, "patient_id", "left_semi").agg(
        F.round(try_divide(F.sum("value_sum"), F.sum("n")), 2).alias("avg_a1c"),
        F.round(F.min("low"), 2).alias("min_a1c"),
        F.round(F.max("high"), 2).alias("max_a1c"),
        count("*").alias("diabetic_patients_with_a1c"),
    )


def high_utilizers(
    encounters: DataFrame,
    patients: DataFrame,
    quantile: float = 0.9,
    limit: int | None = 20,
) -> DataFrame:
    """Return patient rows with an encounter count at or above the given quantile, highest first.

    The exact, interpolated quantile covers every patient id in `encounters`, including unknown ones.
    It is computed from a histogram of the counts, which has at most sqrt(2n) rows for n encounters.
    """
    counts = encounters_per_patient(encounters)
    histogram = counts.groupBy("n_encounters").count()
    threshold = histogram.agg(
        percentile("n_encounters", quantile, col("count"))
    ).scalar()
    high_utilizer_counts = counts.filter(col("n_encounters") >= threshold)
    ranked = (
        skew_join(
            patients.select("patient_id", "gender", "race"),
            high_utilizer_counts,
            ["patient_id"],
            "inner",
        )
        .select("patient_id", "n_encounters", "gender", "race")
        .orderBy(desc("n_encounters"), "patient_id", "gender", "race")
    )
    return _apply_limit(ranked, limit)


def labs_per_encounter_class(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute distinct lab results per distinct encounter by class, including encounters without labs."""
    visits = encounters.select("encounter_id", "encounter_class").distinct()
    results = observations.select("encounter_id", "observation_id").filter(
        "encounter_id IS NOT NULL AND observation_id IS NOT NULL"
    )
    visit_counts = visits.groupBy("encounter_class").agg(
        count("encounter_id").alias("encounters")
    )
    lab_counts = (
        skew_join(results, visits, ["encounter_id"], "inner")
        .groupBy("encounter_class")
        .agg(count_distinct("observation_id").alias("labs_ordered"))
    )
    ratio = rounded_ratio(col("labs_ordered"), col("encounters"), 1)
    return (
        union_by_name([visit_counts, lab_counts])
        .groupBy("encounter_class")
        .agg(
            *alias_columns(
                encounters=total("encounters"), labs_ordered=total("labs_ordered")
            )
        )
        .withColumn("labs_per_encounter", ratio)
        .orderBy(desc("labs_per_encounter"), "encounter_class")
    )
