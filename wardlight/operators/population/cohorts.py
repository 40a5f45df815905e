"""The diabetes cohort, deduplicated demographics and per-patient summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct, year

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import union_by_name
from wardlight.functions.numbers import nan_to_null
from wardlight.functions.text import contains_ignore_case
from wardlight.scaling.skew import NO_HOT_KEYS, HotKeys, skew_join
from wardlight.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS, Tables
from wardlight.vocabulary import A1C

DIABETES = "diabetes"
RECORD_COUNTS = {
    "condition_count": CONDITIONS,
    "encounter_count": ENCOUNTERS,
    "lab_count": OBSERVATIONS,
}


def diagnosed_with(term: str) -> Column:
    """Match conditions whose label contains `term`. Labels are used because codes are shared or local."""
    return contains_ignore_case("condition_display", term)


def diabetes_cohort(conditions: DataFrame, term: str = DIABETES) -> DataFrame:
    """Return the distinct patient ids, including null, with a diagnosis whose label contains `term`.

    Status and onset are ignored, and 'Prediabetes' also matches.
    """
    return conditions.filter(diagnosed_with(term)).select("patient_id").distinct()


def diabetes_onsets(conditions: DataFrame) -> DataFrame:
    """Return the earliest valid diabetes `onset` date for each patient who has one."""
    diagnoses = conditions.filter(diagnosed_with(DIABETES))
    onsets = diagnoses.groupBy("patient_id").agg(
        F.min(try_parse_date("onset_date")).alias("onset")
    )
    return onsets.dropna()


def add_cohort_flag(
    df: DataFrame, cohort: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `is_diabetic`: 1 for patients in the cohort, otherwise 0 (including null patient ids)."""
    members = cohort.withColumn("is_diabetic", lit(1))
    return skew_join(df, members, ["patient_id"], hot=hot_keys).fillna(
        {"is_diabetic": 0}
    )


def flag_diabetic(
    df: DataFrame, conditions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Apply `add_cohort_flag` with the diabetes cohort derived from `conditions`."""
    return add_cohort_flag(df, diabetes_cohort(conditions), hot_keys)


def flag_diabetic_patients(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Apply `flag_diabetic` to a DataFrame with one row per patient, which cannot have hot keys."""
    return flag_diabetic(patients, conditions, NO_HOT_KEYS)


def get_demographics(patients: DataFrame) -> DataFrame:
    """Deduplicate demographics to one row per patient id, independent of input order.

    String columns take their minimum non-null value; `birth_year` uses the earliest valid birth date.
    """
    return (
        patients.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            *[F.min(name).alias(name) for name in ("gender", "race", "postal_code")],
            year(F.min(try_parse_date("birth_date"))).alias("birth_year"),
        )
    )


def with_record_counts(patients: DataFrame, tables: Tables) -> DataFrame:
    """Add distinct condition, encounter and lab result counts to a DataFrame with one row per patient.

    The three tables are unioned and aggregated before the join to avoid join fan-out.
    """
    records = union_by_name(
        tables[table.name].selectExpr(
            "patient_id", f"{kind} AS kind", f"{table.key} AS record_id"
        )
        for kind, table in enumerate(RECORD_COUNTS.values())
    )
    counts = (
        records.filter("record_id IS NOT NULL")
        .distinct()
        .groupBy("patient_id")
        .agg(
            *[
                expr(f"count_if(kind = {kind}) AS {name}")
                for kind, name in enumerate(RECORD_COUNTS)
            ]
        )
    )
    return patients.join(counts, "patient_id", "left").fillna(0, list(RECORD_COUNTS))


def patient_summary(tables: Tables) -> DataFrame:
    """Return one row per patient id with record counts and demographics from a single source row."""
    demographics = F.min(struct(*PATIENTS.columns[1:])).alias("details")
    patients = tables["patients"].groupBy("patient_id").agg(demographics)
    return with_record_counts(patients.select("patient_id", "details.*"), tables)


def a1c_trend(observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return every A1c result with its cohort flag, ordered by patient and date."""
    results = observations.filter(col("loinc_code") == A1C.code).select(
        "patient_id", "effective_date", nan_to_null("value").alias("a1c_value")
    )
    # The last sort key acts as a salt, spreading identical rows of one patient and day across partitions.
    return (
        flag_diabetic(results, conditions)
        .withColumn("split", spark_partition_id())
        .orderBy("patient_id", "effective_date", "a1c_value", "split")
        .drop("split")
    )
