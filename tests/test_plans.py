"""Tests for the physical plan properties that determine whether a query scales to large data."""

import re

import pytest

from tests.support import get_module_functions, get_physical_plan
from wardlight.operators.ingest import queries as ingest
from wardlight.operators.longitudinal import queries as longitudinal
from wardlight.operators.population import queries as population
from wardlight.operators.quality import queries as quality
from wardlight.session import session_settings
from wardlight.sources.tables import read_clinical
from wardlight.sources.warehouse import Warehouse

QUERIES = get_module_functions(ingest, quality, population, longitudinal)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, hospital_dir, query
):
    plan = get_physical_plan(query(spark, hospital_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        population.a1c_trend,
        population.cohort_a1c_stats,
        longitudinal.a1c_slope_per_patient,
        longitudinal.last_a1c_at_encounter,
    ],
)
def test_a1c_queries_use_predicate_pushdown_and_column_pruning(
    spark, hospital_dir, query
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(query(spark, hospital_dir))
    assert "EqualTo(loinc_code,4548-4)" in plan
    assert "lab_display" not in plan and "observation_id" not in plan


def test_patient_summary_joins_once_after_aggregation(spark, hospital_dir):
    assert (
        get_physical_plan(population.patient_summary(spark, hospital_dir)).count(
            "Join "
        )
        == 1
    )


def test_stratified_sample_applies_group_limit_before_shuffle(spark, hospital_dir):
    plan = get_physical_plan(population.chart_review_sample(spark, hospital_dir))
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan)


def test_trend_view_supports_aqe_skew_join(spark, awkward_dir, tmp_path):
    tables = read_clinical(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(tables | {"observations": tables["observations"].repartition(4)})
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with session_settings(spark, settings):
        trend = warehouse.table("v_a1c_trend")
        trend.collect()
        assert "skew=true" in get_physical_plan(trend)
