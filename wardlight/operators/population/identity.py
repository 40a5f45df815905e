"""Resolve registry links between patient records into one identity per person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from wardlight.functions.frames import union_by_name
from wardlight.operators.population.cohorts import with_record_counts
from wardlight.scaling.graphs import connected_components
from wardlight.scaling.skew import skew_join, join_small_table
from wardlight.schemas import CHILD_TABLES, Table, Tables


def resolve_master_ids(links: DataFrame) -> DataFrame:
    """Map each linked, non-master `patient_id` to `master_id`, the smallest ID in its cluster."""
    edges = links.selectExpr("patient_id AS source", "other_patient_id AS target")
    return connected_components(edges).selectExpr(
        "node AS patient_id", "root AS master_id"
    )


def patient_identity_clusters(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return the master ID and cluster size for every ID in `patients` or `links`.

    Links are resolved transitively, including through IDs that are missing from `patients`.
    An unlinked ID is its own master.
    """
    master_ids = resolve_master_ids(links)
    cluster_sizes = master_ids.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = union_by_name(
        [
            skew_join(master_ids, cluster_sizes, ["master_id"]),
            cluster_sizes.withColumn("patient_id", col("master_id")),
        ]
    )
    linked_ids = links.select(explode(array("patient_id", "other_patient_id")))
    all_ids = patients.select("patient_id").union(linked_ids).dropna().distinct()
    return all_ids.join(clustered, "patient_id", "left").select(
        "patient_id",
        coalesce("master_id", "patient_id").alias("master_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def person_summary(tables: Tables, links: DataFrame) -> DataFrame:
    """Count records per person, aggregating across linked duplicate patient records.

    Returns one row per cluster with at least one ID in the patients table. `n_patient_ids` counts
    only those IDs, while the record counts also include linked IDs missing from that table.
    """
    master_ids = resolve_master_ids(links)
    resolved_id = coalesce("master_id", "patient_id")

    def remap_patient_ids(table: Table) -> DataFrame:
        df = tables[table.name].select("patient_id", table.key)
        return join_small_table(df, master_ids, ["patient_id"]).withColumn(
            "patient_id", resolved_id
        )

    people = (
        tables["patients"]
        .select("patient_id")
        .dropna()
        .distinct()
        .join(master_ids, "patient_id", "left")
        .groupBy(resolved_id.alias("patient_id"))
        .agg(count("*").alias("n_patient_ids"))
    )
    child_tables = {table.name: remap_patient_ids(table) for table in CHILD_TABLES}
    return with_record_counts(people, child_tables).withColumnRenamed(
        "patient_id", "master_id"
    )
