"""Generate any number of synthetic patient bundles for load testing.

Every value is derived from a hash of the seed, the patient index and the field, so the data does not
depend on partitioning or task retries, and generating it needs no shuffle. Values are sampled
uniformly, with inclusive bounds.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_add,
    expr,
    lit,
    md5,
    overlay,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wardlight import vocabulary
from wardlight.functions.frames import sql_literal
from wardlight.operators.ingest.encode import encode_bundle, encode_entry
from wardlight.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS, Table

# Diagnoses for synthetic patients, as (SNOMED CT code, label). Heart failure shares the code for
# type 2 diabetes, which is another reason cohorts are defined by label.
DIAGNOSES = (
    ("44054006", "Diabetes mellitus type 2"),
    ("38341003", "Hypertension"),
    ("13645005", "Chronic obstructive pulmonary disease"),
    ("44054006", "Congestive heart failure"),
    ("73211009", "Diabetes mellitus"),
    ("195967001", "Asthma"),
)

# Inclusive bounds for the generated values.
BIRTH_DATES = (date(1940, 1, 1), date(2005, 12, 31))
CARE_DATES = (vocabulary.STUDY_START, vocabulary.STUDY_END)
POSTAL_CODES = (10_000, 99_999)
VISIT_HOURS = (6, 20)
CONDITIONS_PER_PATIENT = (0, 4)
ENCOUNTERS_PER_PATIENT = (1, 8)
OBSERVATIONS_PER_PATIENT = (2, 12)

# The dashes and the version and variant digits that format 32 hex digits as a version 4 UUID.
_UUID_SEPARATORS = ((9, "-"), (14, "-4"), (19, "-8"), (24, "-"))
# About 128 MB of text per task.
_PATIENTS_PER_TASK = 20_000


class _Dice:
    """A deterministic pseudorandom value generator for the resource identified by `scope`."""

    def __init__(self, *scope: Column):
        self._scope = scope

    def of(self, table: Table, index: Column) -> "_Dice":
        return _Dice(*self._scope, lit(table.name), index)

    def integer(self, field: str, low: int | Column, high: int | Column) -> Column:
        field_hash = xxhash64(*self._scope, lit(field))
        return (pmod(field_hash, lit(high - low + 1)) + low).cast("int")

    def choice(self, field: str, options: Sequence) -> Column:
        """Pick one of `options`. The same `field` picks the same index from lists of equal length."""
        return expr(sql_literal(list(options)))[
            self.integer(field, 0, len(options) - 1)
        ]

    def day(self, field: str, start: date, end: date) -> Column:
        return date_add(lit(start), self.integer(field, 0, (end - start).days)).cast(
            "string"
        )

    def uuid(self) -> Column:
        uuid_col = md5(concat_ws("/", *self._scope))
        for position, separator in _UUID_SEPARATORS:
            uuid_col = overlay(uuid_col, lit(separator), position, len(separator) - 1)
        return uuid_col


def _generate_patient_columns(patient: _Dice) -> dict[str, Column]:
    return {
        "patient_id": col("patient_id"),
        "gender": patient.choice("gender", vocabulary.GENDERS),
        "birth_date": patient.day("birth", *BIRTH_DATES),
        "race": patient.choice("race", vocabulary.RACES),
        "postal_code": patient.integer("postal", *POSTAL_CODES).cast("string"),
    }


def _generate_condition_columns(patient: _Dice, dice: _Dice) -> dict[str, Column]:
    codes, labels = zip(*DIAGNOSES)
    return {
        "snomed_code": dice.choice("diagnosis", codes),
        "condition_display": dice.choice("diagnosis", labels),
        "onset_date": dice.day("onset", *CARE_DATES),
        "clinical_status": dice.choice("status", vocabulary.CLINICAL_STATUSES),
    }


def _generate_encounter_columns(patient: _Dice, dice: _Dice) -> dict[str, Column]:
    times = [f"T{hour:02d}:00:00" for hour in range(VISIT_HOURS[0], VISIT_HOURS[1] + 1)]
    return {
        "encounter_class": dice.choice("class", vocabulary.ENCOUNTER_CLASSES),
        "encounter_start": concat(
            dice.day("start", *CARE_DATES), dice.choice("hour", times)
        ),
        "status": lit("finished"),
    }


def _generate_observation_columns(patient: _Dice, dice: _Dice) -> dict[str, Column]:
    codes, labels, lows, highs, units = zip(*vocabulary.CORE_LABS.values())
    low, high = (
        dice.choice("lab", [round(100 * bound) for bound in bounds])
        for bounds in (lows, highs)
    )
    encounter_index = dice.integer(
        "visit", 1, patient.integer(ENCOUNTERS.name, *ENCOUNTERS_PER_PATIENT)
    )
    return {
        "encounter_id": patient.of(ENCOUNTERS, encounter_index).uuid(),
        "loinc_code": dice.choice("lab", codes),
        "lab_display": dice.choice("lab", labels),
        "value": dice.integer("hundredths", low, high) / 100,
        "unit": dice.choice("lab", units),
        "effective_date": dice.day("effective", *CARE_DATES),
        "status": lit("final"),
    }


def _generate_bundle_entries(
    patient: _Dice,
    table: Table,
    count_bounds: tuple[int, int],
    generate_columns: Callable[[_Dice, _Dice], dict[str, Column]],
) -> Column:
    """Generate a random number of child table rows for one patient, encoded as bundle entries."""

    def build_row(index: Column) -> Column:
        dice = patient.of(table, index)
        values = {
            table.key: dice.uuid(),
            "patient_id": col("patient_id"),
            **generate_columns(patient, dice),
        }
        return struct(*[values[name].alias(name) for name in table.columns])

    indices = F.slice(
        sequence(lit(1), lit(count_bounds[1])),
        1,
        patient.integer(table.name, *count_bounds),
    )
    return transform(
        transform(indices, build_row), lambda row: encode_entry(table, row)
    )


def generate_synthetic_bundles(
    spark: SparkSession, n_patients: int, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """Generate one `payload` per patient: a bundle with their conditions, encounters and lab results."""
    if n_patients < 0:
        raise ValueError("The number of patients cannot be negative.")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_patients / _PATIENTS_PER_TASK),
    )
    patient = _Dice(lit(seed).cast("bigint"), col("id"))
    entries = concat(
        array(encode_entry(PATIENTS, _generate_patient_columns(patient))),
        _generate_bundle_entries(
            patient, CONDITIONS, CONDITIONS_PER_PATIENT, _generate_condition_columns
        ),
        _generate_bundle_entries(
            patient, ENCOUNTERS, ENCOUNTERS_PER_PATIENT, _generate_encounter_columns
        ),
        _generate_bundle_entries(
            patient,
            OBSERVATIONS,
            OBSERVATIONS_PER_PATIENT,
            _generate_observation_columns,
        ),
    )
    indices_df = spark.range(n_patients, numPartitions=partitions)
    return indices_df.withColumn("patient_id", patient.uuid()).select(
        encode_bundle(entries).alias("payload")
    )
