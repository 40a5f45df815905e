"""Longitudinal A1c analysis: glycemic control, missed diagnoses, trends and as-of values per encounter."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    regr_slope,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import create_literal_df, alias_columns, union_by_name
from wardlight.functions.numbers import total
from wardlight.operators.longitudinal.calendars import annotate_days, patient_day_window
from wardlight.operators.longitudinal.results import (
    get_dated_results,
    exclude_entered_in_error,
)
from wardlight.operators.population.cohorts import diabetes_cohort, diabetes_onsets
from wardlight.vocabulary import A1C, STUDY_END, STUDY_START

_DAYS_PER_YEAR = 365.25
_HALF_YEAR = 183
_QUARTER = 92
# Slopes below this magnitude are floating-point noise and are treated as zero.
_SLOPE_TOLERANCE = 1e-9


def a1c_control_by_year(
    conditions: DataFrame,
    observations: DataFrame,
    start: date = STUDY_START,
    end: date = STUDY_END,
    poor_control_threshold: float = 9.0,
) -> DataFrame:
    """Count, per year, the diabetes patients diagnosed to date, those tested and those poorly controlled.

    Control is based on the last test of the year. Same-day ties resolve to the lowest value.
    """
    onset_years = diabetes_onsets(conditions).select(
        "patient_id", F.year("onset").alias("since")
    )
    last_tests = (
        get_dated_results(observations, A1C)
        .groupBy("patient_id", F.year("day").alias("year"))
        .agg(max_by("value", struct("day", -col("value"))).alias("last_value"))
        .join(onset_years, "patient_id")
        .filter("since <= year")
        .select("year", "last_value")
    )
    cohort_years = sequence(greatest("since", lit(start.year)), lit(end.year))
    cohort_counts = (
        onset_years.filter(col("since") <= end.year)
        .groupBy("since")
        .count()
        .select(explode(cohort_years).alias("year"), "count")
    )
    years = [(year,) for year in range(start.year, end.year + 1)]
    return (
        union_by_name(
            [
                last_tests,
                cohort_counts,
                create_literal_df(conditions.sparkSession, years, "year: int"),
            ]
        )
        .filter(col("year").between(start.year, end.year))
        .groupBy("year")
        .agg(
            total("count").alias("n_cohort"),
            count("last_value").alias("n_tested"),
            count_if(col("last_value") > poor_control_threshold).alias("n_poor"),
        )
    )


def overdue_a1c_tests(
    conditions: DataFrame,
    observations: DataFrame,
    patients: DataFrame,
    as_of: date = STUDY_END,
    target: float = 7.0,
) -> DataFrame:
    """Return the diabetes patients in `patients` whose next A1c test was due before `as_of`.

    A test is due six months after a result below `target` and three months after any other result.
    With no result, it is due three months after diagnosis. Patients with neither date are returned
    with a null due date. Same-day ties resolve to the highest value. Results entered in error and
    dates after `as_of` are ignored.
    """
    last_tests = (
        get_dated_results(exclude_entered_in_error(observations), A1C)
        .filter(col("day") <= as_of)
        .groupBy("patient_id")
        .agg(F.max(struct("day", "value")).alias("last"))
    )
    interval_days = when(col("last.value") < target, _HALF_YEAR).otherwise(_QUARTER)
    return (
        diabetes_cohort(conditions)
        .join(patients.select("patient_id").distinct(), "patient_id")
        .join(
            diabetes_onsets(conditions).filter(col("onset") <= as_of),
            "patient_id",
            "left",
        )
        .join(last_tests, "patient_id", "left")
        .withColumn("due", date_add(coalesce("last.day", "onset"), interval_days))
        .filter(col("due").isNull() | (col("due") < as_of))
        .select(
            "patient_id",
            col("last.day").cast("string").alias("last_test_date"),
            col("last.value").alias("last_a1c"),
            col("due").cast("string").alias("due_date"),
            datediff(lit(as_of), "due").alias("days_overdue"),
        )
    )


def undiagnosed_diabetes(
    observations: DataFrame,
    conditions: DataFrame,
    patients: DataFrame,
    threshold: float = 6.5,
) -> DataFrame:
    """Return known patients with an elevated A1c on two or more days but no diabetes diagnosis."""
    day_number = row_number().over(patient_day_window())
    return (
        get_dated_results(observations, A1C)
        .filter(col("value") >= threshold)
        .groupBy("patient_id", "day")
        .agg(F.max("value").alias("value"))
        .withColumn("confirms", day_number == 2)
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_days"),
            F.min(when(col("confirms"), col("day")))
            .cast("string")
            .alias("confirmed_on"),
            F.max("value").alias("max_a1c"),
        )
        .filter("n_days >= 2")
        .join(patients.select("patient_id").distinct(), "patient_id")
        .join(
            diabetes_cohort(conditions).withColumn("diagnosed", lit(True)),
            "patient_id",
            "left",
        )
        .filter("diagnosed IS NULL")
        .drop("diagnosed")
    )


def a1c_slope_per_patient(observations: DataFrame) -> DataFrame:
    """Compute the annual least-squares slope of daily mean A1c for patients tested on two or more days."""
    slope = regr_slope("value", unix_date("day")) * _DAYS_PER_YEAR
    return (
        get_dated_results(observations, A1C)
        .groupBy("patient_id", "day")
        .agg(avg("value").alias("value"))
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                n_days=count("*"),
                first_date=F.min("day").cast("string"),
                last_date=F.max("day").cast("string"),
                first_a1c=min_by("value", "day"),
                last_a1c=max_by("value", "day"),
                slope_per_year=when(F.abs(slope) < _SLOPE_TOLERANCE, 0.0).otherwise(
                    slope
                ),
            )
        )
        .filter("n_days >= 2")
    )


def a1c_around_diagnosis(
    conditions: DataFrame, observations: DataFrame, window_days: int = 365
) -> DataFrame:
    """Count and average A1c results in the windows up to and after the first diabetes diagnosis."""
    daily_totals = (
        get_dated_results(observations, A1C)
        .groupBy("patient_id", "day")
        .agg(count("*").alias("n"), F.sum("value").alias("value_sum"))
    )
    offset = datediff("day", "onset")
    agg_exprs = []
    for period, in_period in {
        "before": offset.between(-window_days, 0),
        "after": offset.between(1, window_days),
    }.items():
        n = F.sum(when(in_period, col("n")))
        mean = F.sum(when(in_period, col("value_sum"))) / n
        agg_exprs += [
            coalesce(n, lit(0)).alias(f"n_{period}"),
            mean.alias(f"mean_{period}"),
        ]
    return (
        diabetes_onsets(conditions)
        .join(daily_totals, "patient_id", "left")
        .groupBy("patient_id", col("onset").cast("string").alias("index_date"))
        .agg(*agg_exprs)
    )


def last_a1c_at_encounter(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each encounter row to the patient's latest A1c on or before the encounter date.

    Encounters and tests are unioned, and the last result is forward-filled per patient in date
    order. Same-day ties resolve to the highest value.
    """
    visits = encounters.select(
        "encounter_id",
        "patient_id",
        "encounter_start",
        try_parse_date("encounter_start").alias("day"),
    )
    tests = (
        get_dated_results(observations, A1C)
        .groupBy("patient_id", "day")
        .agg(F.max("value").alias("value"))
    )

    def forward_fill_a1c(df: DataFrame) -> DataFrame:
        is_test = col("value").isNotNull()
        filled_columns = {
            "tested": F.max(when(is_test, col("day"))).over(patient_day_window()),
            "a1c_value": last("value", ignorenulls=True).over(patient_day_window()),
        }
        return (
            union_by_name([df, tests])
            .withColumns(filled_columns)
            .filter(~is_test)
            .drop("value")
        )

    return union_by_name(annotate_days(visits, forward_fill_a1c)).select(
        "encounter_id",
        "patient_id",
        "encounter_start",
        col("tested").cast("string").alias("a1c_date"),
        "a1c_value",
        datediff("day", "tested").alias("days_since"),
    )
