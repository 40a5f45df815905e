"""Selecting and standardizing lab results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lower,
    map_from_entries,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
)

from wardlight.functions.dates import try_parse_date
from wardlight.functions.numbers import nan_to_null
from wardlight.scaling.skew import join_small_table
from wardlight.vocabulary import A1C, CORE_LABS, WITHDRAWN, Lab


def is_plausible(lab: Lab) -> Column:
    """Return a predicate matching observations of `lab` with a value in its plausible range.

    A1c is matched by LOINC code. Other labs are matched by exact label because sites use local codes.
    """
    is_lab = (
        col("loinc_code") == lab.code if lab == A1C else col("lab_display") == lab.label
    )
    return is_lab & col("value").between(float(lab.low), float(lab.high))


def get_dated_results(observations: DataFrame, lab: Lab) -> DataFrame:
    """Return (patient_id, day, value) for the lab's plausible results with a patient id and a valid date."""
    return (
        observations.filter(is_plausible(lab))
        .select("patient_id", try_parse_date("effective_date").alias("day"), "value")
        .filter("patient_id IS NOT NULL AND day IS NOT NULL")
    )


def exclude_entered_in_error(observations: DataFrame) -> DataFrame:
    """Filter out results that were entered in error."""
    return observations.filter(~col("status").eqNullSafe(WITHDRAWN))


def get_catalogued_results(
    observations: DataFrame, catalog: DataFrame, lab: Lab
) -> DataFrame:
    """Like `get_dated_results`, but match rows using the catalog and convert them to the lab's unit.

    Rows match by code or case-insensitive label. The limits and conversion factor are looked up by
    unit, also case-insensitively. The lab's standard unit does not need a catalog entry.
    """

    def normalize(column: str) -> Column:
        return lower(trim(column))

    entries = catalog.filter(
        (col("lab_name") == lab.label) & (col("standard_unit") == lab.unit)
    )
    unit_spec = struct(
        normalize("unit").alias("unit"), "low_limit", "high_limit", "factor"
    )
    # Both scalar subqueries stay small, as they collect the codes and units of a single lab.
    codes = entries.agg(collect_set("loinc_code")).scalar()
    units = entries.agg(sort_array(collect_set(unit_spec))).scalar()
    value = col("value")
    entry = get(F.filter("units", lambda spec: spec["unit"] == normalize("unit")), 0)
    converted = expr(
        "if(value BETWEEN entry.low_limit AND entry.high_limit, value * entry.factor, NULL)"
    )
    unconverted = when(
        (normalize("unit") == lab.unit.lower()) & value.between(lab.low, lab.high),
        value,
    )
    return (
        observations.filter(
            array_contains(codes, col("loinc_code"))
            | (normalize("lab_display") == lab.label.lower())
        )
        .withColumn("units", units)
        .withColumn("entry", entry)
        .select(
            "patient_id",
            try_parse_date("effective_date").alias("day"),
            coalesce(converted, unconverted).alias("value"),
        )
        .dropna()
    )


def standardize_lab_results(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert each result to its lab's standard unit and add a plausibility flag.

    Flags in order of precedence: no_value, unknown_lab, unknown_unit, low, high, ok.
    """
    unit_spec = struct("low_limit", "high_limit", "standard_unit", "factor")
    units_by_code = catalog.groupBy("loinc_code").agg(
        map_from_entries(collect_set(struct("unit", unit_spec))).alias("units")
    )
    results = observations.select(
        "observation_id",
        "patient_id",
        "loinc_code",
        "unit",
        nan_to_null("value").alias("value"),
    )
    value, match = col("value"), col("match")
    flag = (
        when(value.isNull(), "no_value")
        .when(col("units").isNull(), "unknown_lab")
        .when(match.isNull(), "unknown_unit")
        .when(value < match["low_limit"], "low")
        .when(value > match["high_limit"], "high")
        .otherwise("ok")
    )
    return (
        join_small_table(results, units_by_code, ["loinc_code"])
        .withColumn("match", when(value.isNotNull(), try_element_at("units", "unit")))
        .select(
            "observation_id",
            "patient_id",
            "loinc_code",
            (value * match["factor"]).alias("standard_value"),
            "match.standard_unit",
            flag.alias("flag"),
        )
    )


def latest_labs_per_patient(
    patients: DataFrame, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one wide row per patient with the latest plausible value of each core lab, in standard units.

    Same-day ties resolve to the highest value.
    """
    core_catalog = catalog.filter(
        col("lab_name").isin([lab.label for lab in CORE_LABS.values()])
    )
    results = observations.select(
        "patient_id", "loinc_code", "unit", "value", "effective_date"
    )
    valid_results = (
        join_small_table(results, core_catalog, ["loinc_code", "unit"], "inner")
        .withColumn("day", try_parse_date("effective_date"))
        .filter("value BETWEEN low_limit AND high_limit AND day IS NOT NULL")
    )
    dated_value = expr("struct(day, value * factor AS value)")
    latest_results = valid_results.groupBy("patient_id").agg(
        *[
            F.max(when(col("lab_name") == lab.label, dated_value))["value"].alias(name)
            for name, lab in CORE_LABS.items()
        ],
        F.max("day").cast("string").alias("last_lab_date"),
    )
    patient_ids = (
        patients.filter("patient_id IS NOT NULL").select("patient_id").distinct()
    )
    return patient_ids.join(latest_results, "patient_id", "left")
