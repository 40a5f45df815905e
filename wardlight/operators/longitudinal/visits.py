"""Longitudinal visit analysis: return rates, care episodes, frequent emergency use and time to admission."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    product,
    struct,
    when,
    year,
)

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import alias_columns, union_by_name
from wardlight.functions.numbers import to_indicator
from wardlight.operators.longitudinal.calendars import annotate_days, patient_day_window
from wardlight.operators.population.cohorts import flag_diabetic_patients
from wardlight.vocabulary import ACUTE_CLASSES, STUDY_END, STUDY_START


def get_dated_visits(encounters: DataFrame) -> DataFrame:
    """Return (patient_id, day, encounter_class, encounter_id) for rows with a patient id and a valid date."""
    day = try_parse_date("encounter_start").alias("day")
    visits = encounters.select("patient_id", day, "encounter_class", "encounter_id")
    return visits.filter("patient_id IS NOT NULL AND day IS NOT NULL")


def acute_return_rate(encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the share of acute visits followed by another within `window_days`, per year and class.

    Visits are deduplicated by patient, day and class. Same-day visits do not count as returns.
    """
    has_return = datediff(lead("day").over(patient_day_window()), "day") <= window_days
    encounter_class = col("encounter_class")
    classes = array(
        *[when(bool_or(encounter_class == name), name) for name in ACUTE_CLASSES]
    )
    return (
        get_dated_visits(encounters.filter(encounter_class.isin(*ACUTE_CLASSES)))
        .groupBy("patient_id", "day")
        .agg(classes.alias("classes"))
        .withColumn("returned", has_return)
        .select(
            year("day").alias("year"),
            explode("classes").alias("encounter_class"),
            "returned",
        )
        .filter(encounter_class.isNotNull())
        .groupBy("year", "encounter_class")
        .agg(count("*").alias("n_visits"), count_if("returned").alias("n_returns"))
        .withColumn("return_pct", expr("n_returns * 100 / n_visits"))
    )


def care_episodes(encounters: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's visits into numbered episodes, splitting on gaps over `max_gap_days`."""
    is_same_episode = (
        datediff("day", lag("day").over(patient_day_window())) <= max_gap_days
    )

    def add_episode_number(visits: DataFrame) -> DataFrame:
        episode_no = (
            F.sum("starts").over(patient_day_window()).cast("int").alias("episode_no")
        )
        return visits.withColumn("starts", 1 - to_indicator(is_same_episode)).select(
            *visits.columns, episode_no
        )

    agg_exprs = alias_columns(
        first_date=F.min("day").cast("string"),
        last_date=F.max("day").cast("string"),
        n_encounters=count_distinct("encounter_id"),
        has_admission=bool_or(col("encounter_class").eqNullSafe("inpatient")),
    )
    annotated_dfs = annotate_days(get_dated_visits(encounters), add_episode_number)
    return union_by_name(
        df.groupBy("patient_id", "episode_no").agg(*agg_exprs) for df in annotated_dfs
    )


def frequent_emergency_users(
    encounters: DataFrame, min_visits: int = 4, window_days: int = 365
) -> DataFrame:
    """Return patients reaching `min_visits` emergency days in a rolling window, with flag date and peak."""
    visit_count, day = col("visits"), col("day")
    return (
        get_dated_visits(encounters.filter(col("encounter_class") == "emergency"))
        .select("patient_id", "day")
        .distinct()
        .withColumn(
            "visits",
            count("*").over(patient_day_window().rangeBetween(1 - window_days, 0)),
        )
        .filter(visit_count >= min_visits)
        .groupBy("patient_id")
        .agg(
            F.min(day).cast("string").alias("flagged_on"),
            F.max(visit_count).cast("int").alias("peak_visits"),
            min_by(day, struct(-visit_count, day)).cast("string").alias("peak_date"),
        )
    )


def time_to_first_admission(
    encounters: DataFrame,
    conditions: DataFrame,
    start: date = STUDY_START,
    end: date = STUDY_END,
) -> DataFrame:
    """Compute Kaplan-Meier curves of the time from first visit to first admission, by diabetes cohort.

    Patients not admitted by `end` are censored on that date. Patients are pre-aggregated by elapsed
    day, so each window partition is bounded by the length of the study period.
    """
    first_admission = F.min(when(col("encounter_class") == "inpatient", col("day")))
    follow_up = (
        get_dated_visits(encounters)
        .filter(col("day").between(start, end))
        .groupBy("patient_id")
        .agg(
            datediff(coalesce(first_admission, lit(end)), F.min("day")).alias(
                "elapsed_days"
            ),
            first_admission.isNotNull().alias("admitted"),
        )
    )
    cohort_window = Window.partitionBy("is_diabetic")
    survival = product(expr("1 - n_events / n_at_risk")).over(
        cohort_window.orderBy("elapsed_days")
    )
    return (
        flag_diabetic_patients(follow_up, conditions)
        .groupBy("is_diabetic", "elapsed_days")
        .agg(count("*").alias("n_leaving"), count_if("admitted").alias("n_events"))
        .withColumn(
            "n_at_risk",
            F.sum("n_leaving").over(cohort_window.orderBy(desc("elapsed_days"))),
        )
        .filter("n_events > 0")
        .select(
            "is_diabetic",
            "elapsed_days",
            "n_at_risk",
            "n_events",
            survival.alias("survival"),
        )
    )
