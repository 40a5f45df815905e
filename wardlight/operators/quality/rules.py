"""Rule definitions and thresholds for the data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardlight.schemas import CHILD_TABLES, CLINICAL_TABLES
from wardlight.vocabulary import CORE_LABS, Lab

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
MISSING_COLUMN = "MISSING_COLUMN"


class Thresholds(NamedTuple):
    """Percentages of invalid rows at or above which a check warns or fails. 0% always passes."""

    warn_from: float
    fail_from: float

    def status(self, percent: Column) -> Column:
        return (
            when((percent == 0) | (percent < self.warn_from), PASS)
            .when(percent < self.fail_from, WARN)
            .otherwise(FAIL)
        )


class ForeignKey(NamedTuple):
    """A column whose values must exist in the parent table's column of the same name.

    Nulls are checked like any other value unless the foreign key is `optional`.
    """

    table: str
    column: str = "patient_id"
    parent: str = "patients"
    optional: bool = False


MISSING_VALUE_THRESHOLDS = Thresholds(warn_from=5, fail_from=20)
ORPHAN_THRESHOLDS = Thresholds(warn_from=0, fail_from=1)
OUT_OF_RANGE_THRESHOLDS = Thresholds(warn_from=0, fail_from=2)
UNUSABLE_INPUT_THRESHOLDS = Thresholds(warn_from=0, fail_from=5)

# Columns that should be populated in every row, by table.
REQUIRED_COLUMNS = {
    "patients": ("patient_id", "gender", "birth_date"),
    "conditions": ("patient_id", "snomed_code", "onset_date"),
    "encounters": ("patient_id", "encounter_class", "encounter_start"),
    "observations": ("patient_id", "loinc_code", "value", "effective_date"),
}
PRIMARY_KEYS = {table.name: table.key for table in CLINICAL_TABLES}
PATIENT_FOREIGN_KEYS = tuple(ForeignKey(table.name) for table in CHILD_TABLES)
ENCOUNTER_FOREIGN_KEY = ForeignKey(
    "observations", "encounter_id", "encounters", optional=True
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for a data quality run. The defaults produce the standard report.

    Two flags make the checks stricter. Range rules match labels by substring, so Hemoglobin also
    applies to A1c results, unless `exact_labels` is set. Statuses are based on the rounded
    percentage, which hides one orphan in 30,000 rows, unless `grade_unrounded` is set.
    """

    required_columns: Mapping[str, Sequence[str]] = field(
        default_factory=REQUIRED_COLUMNS.copy
    )
    primary_keys: Mapping[str, str] = field(default_factory=PRIMARY_KEYS.copy)
    foreign_keys: Sequence[ForeignKey] = PATIENT_FOREIGN_KEYS
    lab_ranges: Sequence[Lab] = tuple(CORE_LABS.values())
    missing_values: Thresholds = MISSING_VALUE_THRESHOLDS
    orphans: Thresholds = ORPHAN_THRESHOLDS
    out_of_range: Thresholds = OUT_OF_RANGE_THRESHOLDS
    unusable_input: Thresholds = UNUSABLE_INPUT_THRESHOLDS
    exact_labels: bool = False
    grade_unrounded: bool = False

    @property
    def table_names(self) -> list[str]:
        """Names of all tables referenced by the rules."""
        fk_tables = [
            name for key in self.foreign_keys for name in (key.parent, key.table)
        ]
        lab_tables = ["observations"] if self.lab_ranges else []
        return list(
            dict.fromkeys(
                [*self.required_columns, *self.primary_keys, *fk_tables, *lab_tables]
            )
        )
