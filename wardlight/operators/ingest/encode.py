"""Serialize flat rows as FHIR resources and group them into bundles (the inverse of flattening)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from wardlight.functions.frames import alias_columns, union_by_name
from wardlight.scaling.ordering import RunningTotal, ordered_window
from wardlight.scaling.skew import find_hot_keys
from wardlight.schemas import CLINICAL_TABLES, Table, Tables
from wardlight.vocabulary import LOINC_SYSTEM, RACE_EXTENSION, SNOMED_SYSTEM


def _struct_or_null(**fields: Column) -> Column:
    """Return a struct, or null if all fields are null, since FHIR does not allow empty objects."""
    has_content = coalesce(
        *[when(value.isNotNull(), True) for value in fields.values()]
    )
    return when(has_content, struct(*alias_columns(**fields)))


def _array_if_present(required_col: Column, **fields: Column) -> Column:
    return when(required_col.isNotNull(), array(struct(*alias_columns(**fields))))


def _build_reference(resource_type: str, target_id: Column) -> Column:
    return _struct_or_null(reference=concat(lit(f"{resource_type}/"), target_id))


def _build_codeable_concept(system: str, code: Column, display: Column) -> Column:
    coding = _array_if_present(
        coalesce(code, display), system=lit(system), code=code, display=display
    )
    return _struct_or_null(coding=coding)


def _build_resource_fields(
    table: Table, row: Mapping[str, Column] | Column
) -> dict[str, Column]:
    match table.resource_type:
        case "Patient":
            race = row["race"]
            postal_code = row["postal_code"]
            return {
                "gender": row["gender"],
                "birthDate": row["birth_date"],
                "extension": _array_if_present(
                    race, url=lit(RACE_EXTENSION), valueString=race
                ),
                "address": _array_if_present(postal_code, postalCode=postal_code),
            }
        case "Condition":
            status = row["clinical_status"]
            return {
                "subject": _build_reference("Patient", row["patient_id"]),
                "code": _build_codeable_concept(
                    SNOMED_SYSTEM, row["snomed_code"], row["condition_display"]
                ),
                "onsetDateTime": row["onset_date"],
                "clinicalStatus": _struct_or_null(
                    coding=_array_if_present(status, code=status)
                ),
            }
        case "Encounter":
            return {
                "subject": _build_reference("Patient", row["patient_id"]),
                "class": _struct_or_null(code=row["encounter_class"]),
                "period": _struct_or_null(start=row["encounter_start"]),
                "status": row["status"],
            }
        case "Observation":
            # JSON cannot represent NaN or infinity.
            finite_value = when(F.abs(row["value"]) < float("inf"), row["value"])
            return {
                "subject": _build_reference("Patient", row["patient_id"]),
                "encounter": _build_reference("Encounter", row["encounter_id"]),
                "code": _build_codeable_concept(
                    LOINC_SYSTEM, row["loinc_code"], row["lab_display"]
                ),
                "valueQuantity": _struct_or_null(value=finite_value, unit=row["unit"]),
                "effectiveDateTime": row["effective_date"],
                "status": row["status"],
            }
    raise ValueError(f"No flat layout for {table.resource_type} resources.")


def encode_entry(table: Table, row: Mapping[str, Column] | Column) -> Column:
    """Serialize a struct or column mapping as a JSON bundle entry, omitting null fields."""
    fields = alias_columns(
        resourceType=lit(table.resource_type),
        id=row[table.key],
        **_build_resource_fields(table, row),
    )
    return to_json(
        struct(struct(*fields).alias("resource")), {"ignoreNullFields": "true"}
    )


def encode_bundle(entries: Column) -> Column:
    """Build the JSON for a collection bundle from an array of serialized entries."""
    prefix = '{"resourceType":"Bundle","type":"collection","entry":['
    return concat(lit(prefix), array_join(entries, ","), lit("]}"))


def build_patient_bundles(tables: Tables, max_resources: int = 1_000) -> DataFrame:
    """Return one (patient_id, payload) row per bundle, covering all rows with a non-null `patient_id`.

    Each patient's resources are sorted and split into chunks of `max_resources`, so the output is
    deterministic. Hot keys are numbered in slices and their bundles are built across multiple tasks.
    """
    if max_resources < 1:
        raise ValueError("A bundle must be allowed at least one resource.")
    entries = union_by_name(
        tables[table.name]
        .filter("patient_id IS NOT NULL")
        .select(
            "patient_id",
            lit(position).alias("position"),
            encode_entry(table, {name: col(name) for name in table.columns}).alias(
                "entry"
            ),
        )
        for position, table in enumerate(CLINICAL_TABLES)
    )
    hot_keys = find_hot_keys(entries, ["patient_id"], keep_whole=max_resources)
    # Entries with the same sort key are identical, so no tiebreaker is needed.
    numbered = ordered_window(
        entries,
        ["patient_id"],
        ["position", "entry"],
        {"number": RunningTotal()},
        hot_keys,
    )
    sorted_entries = sort_array(collect_list(struct("number", "entry")))["entry"]
    return (
        numbered.groupBy("patient_id", ceil(col("number") / max_resources))
        .agg(encode_bundle(sorted_entries).alias("payload"))
        .select("patient_id", "payload")
    )
