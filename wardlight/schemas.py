"""Schemas for the four clinical tables and their related inputs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

_TEXT = StringType()
_REAL = DoubleType()
_WHOLE = LongType()
_INSTANT = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A flat clinical table. Its primary key is declared, but never assumed to be unique or non-null."""

    name: str
    resource_type: str
    date_column: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


PATIENTS = Table(
    name="patients",
    resource_type="Patient",
    date_column="birth_date",
    schema=_build_schema(
        patient_id=_TEXT, gender=_TEXT, birth_date=_TEXT, race=_TEXT, postal_code=_TEXT
    ),
)
CONDITIONS = Table(
    name="conditions",
    resource_type="Condition",
    date_column="onset_date",
    schema=_build_schema(
        condition_id=_TEXT,
        patient_id=_TEXT,
        snomed_code=_TEXT,
        condition_display=_TEXT,
        onset_date=_TEXT,
        clinical_status=_TEXT,
    ),
)
ENCOUNTERS = Table(
    name="encounters",
    resource_type="Encounter",
    date_column="encounter_start",
    schema=_build_schema(
        encounter_id=_TEXT,
        patient_id=_TEXT,
        encounter_class=_TEXT,
        encounter_start=_TEXT,
        status=_TEXT,
    ),
)
OBSERVATIONS = Table(
    name="observations",
    resource_type="Observation",
    date_column="effective_date",
    schema=_build_schema(
        observation_id=_TEXT,
        patient_id=_TEXT,
        encounter_id=_TEXT,
        loinc_code=_TEXT,
        lab_display=_TEXT,
        value=_REAL,
        unit=_TEXT,
        effective_date=_TEXT,
        status=_TEXT,
    ),
)

CHILD_TABLES = (CONDITIONS, ENCOUNTERS, OBSERVATIONS)
CLINICAL_TABLES = (PATIENTS, *CHILD_TABLES)
TABLE_NAMES = tuple(table.name for table in CLINICAL_TABLES)

SCHEMAS: dict[str, StructType] = {
    **{table.name: table.schema for table in CLINICAL_TABLES},
    "bundle_lines": _build_schema(
        line_id=_WHOLE, source_site=_TEXT, received_at=_INSTANT, payload=_TEXT
    ),
    "bundle_files": _build_schema(file_name=_TEXT, payload=_TEXT),
    "lab_feed": _build_schema(
        message_id=_WHOLE,
        source_site=_TEXT,
        issued_at=_INSTANT,
        received_at=_INSTANT,
        **{field.name: field.dataType for field in OBSERVATIONS.schema},
    ),
    "patient_links": _build_schema(
        link_id=_WHOLE, patient_id=_TEXT, other_patient_id=_TEXT
    ),
    "lab_catalog": _build_schema(
        loinc_code=_TEXT,
        unit=_TEXT,
        lab_name=_TEXT,
        low_limit=_REAL,
        high_limit=_REAL,
        standard_unit=_TEXT,
        factor=_REAL,
    ),
    "condition_concepts": _build_schema(
        snomed_code=_TEXT, concept_name=_TEXT, parent_code=_TEXT
    ),
}


def apply_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the table's columns, column order and types.

    Extra columns are dropped. Missing columns and values that cannot be cast become null.
    """
    input_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *[
            f"try_cast({field.name if field.name in input_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        ]
    )
