"""Forecast monthly encounter volume from trend and seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    day,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lit,
    month,
    regr_avgx,
    regr_slope,
    trunc,
    try_divide,
    when,
)

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import create_literal_df, union_by_name
from wardlight.vocabulary import ENCOUNTER_CLASSES, STUDY_END, STUDY_START

# Expected visits in a calendar month at which a class's own seasonal factor gets the same weight
# as the factor pooled across all classes.
_SEASONALITY_PRIOR_WEIGHT = 2_000


def encounter_volume_forecast(
    encounters: DataFrame,
    year: int = STUDY_END.year,
    first_year: int = STUDY_START.year,
    classes: Sequence[str] = ENCOUNTER_CLASSES,
) -> DataFrame:
    """Return the `forecast`, `actual` and `year_before` volume for each class and month of `year`.

    The model is fitted on earlier years only. The forecast is a linear trend of the class's visits per
    day, times a seasonal factor that is shrunk toward the pooled factor for small classes. After the
    first aggregation there is one row per class and month.
    """
    visits = encounters.filter(col("encounter_class").isin(list(classes))).select(
        "encounter_class",
        trunc(try_parse_date("encounter_start"), "month").alias("start"),
        lit(True).alias("visit"),
    )
    months = expr(
        f"sequence(DATE'{first_year}-01-01', DATE'{year}-12-01', INTERVAL 1 MONTH)"
    )
    calendar = create_literal_df(
        encounters.sparkSession,
        [(name,) for name in classes],
        "encounter_class: string",
    ).withColumn("start", explode(months))
    monthly_counts = (
        union_by_name(
            [visits.filter(F.year("start").between(first_year, year)), calendar]
        )
        .groupBy("encounter_class", "start")
        .agg(count("visit").alias("actual"))
    )

    class_window = Window.partitionBy("encounter_class")
    month_window = Window.partitionBy(month("start"))
    class_month_window = Window.partitionBy(month("start"), "encounter_class")
    visit_year = F.year("start")
    days_in_month = day(last_day("start"))
    observed = col("seen")
    # Treat the years before a class's first visit as missing history rather than zero demand.
    first_active_year = F.min(when(col("actual") > 0, visit_year)).over(class_window)
    slope = coalesce(
        regr_slope(observed / days_in_month, visit_year).over(class_window), lit(0.0)
    )
    mean_year = regr_avgx(observed, visit_year).over(class_window)
    daily_rate = avg(observed / days_in_month).over(class_window) + slope * (
        visit_year - mean_year
    )
    expected = when(observed.isNotNull(), col("trend"))
    pooled_factor = try_divide(
        F.sum(observed).over(month_window), F.sum(expected).over(month_window)
    )
    seasonal_factor = (
        F.sum(observed).over(class_month_window)
        + _SEASONALITY_PRIOR_WEIGHT * pooled_factor
    ) / (F.sum(expected).over(class_month_window) + _SEASONALITY_PRIOR_WEIGHT)
    return (
        monthly_counts.withColumn(
            "seen", when(visit_year.between(first_active_year, year - 1), col("actual"))
        )
        .withColumn("trend", greatest(daily_rate * days_in_month, lit(0.0)))
        .withColumn("forecast", coalesce(col("trend") * seasonal_factor, lit(0.0)))
        .withColumn(
            "year_before", lag("actual").over(class_month_window.orderBy("start"))
        )
        .filter(visit_year == year)
        .select(
            "encounter_class",
            date_format("start", "yyyy-MM").alias("month"),
            "actual",
            "year_before",
            "forecast",
        )
    )
