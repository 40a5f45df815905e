"""Clinical codes, labels and plausible ranges shared across jobs."""

from datetime import date
from typing import NamedTuple


class Lab(NamedTuple):
    """A lab test with the inclusive bounds of its plausible values."""

    code: str
    label: str
    low: float
    high: float
    unit: str


# The five core labs: LOINC code, label, plausible bounds and unit.
A1C = Lab("4548-4", "Hemoglobin A1c", 4.0, 14.0, "%")
GLUCOSE = Lab("2345-7", "Glucose", 60, 400, "mg/dL")
CREATININE = Lab("2160-0", "Creatinine", 0.4, 5.0, "mg/dL")
HEMOGLOBIN = Lab("718-7", "Hemoglobin", 7.0, 18.0, "g/dL")
BUN = Lab("6299-2", "BUN", 5, 80, "mg/dL")

# Core labs, keyed by their column names in wide tables.
CORE_LABS = {
    "a1c": A1C,
    "glucose": GLUCOSE,
    "creatinine": CREATININE,
    "hemoglobin": HEMOGLOBIN,
    "bun": BUN,
}

# Standard values of the coded columns.
GENDERS = ("male", "female", "other")
RACES = ("white", "black", "asian", "native", "hispanic", "other")
ENCOUNTER_CLASSES = ("ambulatory", "emergency", "inpatient", "wellness")
ACUTE_CLASSES = ("emergency", "inpatient")
CLINICAL_STATUSES = ("active", "resolved", "inactive")
WITHDRAWN = "entered-in-error"

# FHIR canonical URLs for the two code systems and the race extension.
SNOMED_SYSTEM = "http://snomed.info/sct"
LOINC_SYSTEM = "http://loinc.org"
RACE_EXTENSION = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"

# The default study period. Operators that depend on it take it as an argument.
STUDY_START = date(2015, 1, 1)
STUDY_END = date(2024, 12, 31)
