"""De-identify the clinical tables for research by removing direct identifiers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, substring, unhex, when

from wardlight.functions.dates import is_partial_date, try_parse_date, year_prefix
from wardlight.functions.numbers import clip
from wardlight.operators.population.cohorts import get_demographics
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import skew_join
from wardlight.schemas import CHILD_TABLES, Table, Tables
from wardlight.vocabulary import STUDY_END

# Allowlist of coded and numeric columns released unchanged. All others are replaced or dropped.
_RELEASED_COLUMNS = {
    "conditions": ("snomed_code", "clinical_status"),
    "encounters": ("encounter_class", "status"),
    "observations": ("loinc_code", "value", "unit", "status"),
}
_AGE_CAP = 90
_SHA256_BLOCK_SIZE = 64


class Pseudonyms:
    """Keyed pseudonyms: HMAC-SHA256 (RFC 2104) of the ID type and value, using built-in hashes.

    The padded keys are passed in a single-row DataFrame because literals would expose them in
    query plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("Pseudonyms need a secret.")
        key = secret.encode()
        key = hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_SIZE else key
        key = key.ljust(_SHA256_BLOCK_SIZE, b"\0")
        pads = {
            "inner": [bytes(b ^ 0x36 for b in key)],
            "outer": [bytes(b ^ 0x5C for b in key)],
        }
        self._pads = spark.createDataFrame(pa.table(pads))

    def of(self, column: str) -> Column:
        """Pseudonymize an ID column, prefixing its name so equal IDs of different types don't collide."""
        inner_pad, outer_pad = (
            self._pads.select(pad).scalar() for pad in ("inner", "outer")
        )
        message = concat(lit(f"{column}:"), column).cast("binary")
        return sha2(
            concat(outer_pad, unhex(sha2(concat(inner_pad, message), 256))), 256
        )


def deidentify(
    tables: Tables, secret: str, min_area_size: int = 11, year: int = STUDY_END.year
) -> dict[str, DataFrame]:
    """Pseudonymize IDs in the four tables and generalize dates to years and postal codes to areas.

    Display labels and rows for unknown patients are dropped. An area is a postal code prefix and
    is suppressed if it has fewer than `min_area_size` patients. Years are clipped so that they
    never imply an age above 90 as of `year`.
    """
    spark = tables["patients"].sparkSession
    pseudonyms = Pseudonyms(spark, secret)

    def clip_year(value: Column) -> Column:
        return clip(value, year - _AGE_CAP, 9999)

    demographics = materialize(
        get_demographics(tables["patients"]).select(
            pseudonyms.of("patient_id").alias("pseudonym"),
            "gender",
            clip_year(col("birth_year")).alias("birth_year"),
            substring("postal_code", 1, 3).alias("area"),
        )
    )
    area = when(col("count") >= min_area_size, col("area")).alias("area")
    patients = skew_join(demographics, demographics.groupBy("area").count(), ["area"])
    # This lookup links IDs to pseudonyms, so it is recomputed for each table and never persisted.
    pseudonym_lookup = tables["patients"].select("patient_id").distinct()
    pseudonym_lookup = pseudonym_lookup.withColumn(
        "pseudonym", pseudonyms.of("patient_id")
    )

    def deidentify_table(table: Table) -> DataFrame:
        has_date = try_parse_date(table.date_column).isNotNull() | is_partial_date(
            table.date_column
        )
        id_cols = [
            name
            for name in table.columns
            if name.endswith("_id") and name != "patient_id"
        ]
        df = tables[table.name].select(
            "patient_id", *id_cols, table.date_column, *_RELEASED_COLUMNS[table.name]
        )
        return skew_join(df, pseudonym_lookup, ["patient_id"], "inner").select(
            "pseudonym",
            *[
                pseudonyms.of(name).alias(name.replace("_id", "_pseudonym"))
                for name in id_cols
            ],
            clip_year(
                when(has_date, year_prefix(table.date_column).try_cast("int"))
            ).alias("year"),
            *_RELEASED_COLUMNS[table.name],
        )

    child_tables = parallel_map(spark, deidentify_table, CHILD_TABLES)
    return {
        "patients": patients.select("pseudonym", "gender", "birth_year", area),
        **{table.name: df for table, df in child_tables.items()},
    }
