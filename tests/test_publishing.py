"""Tests for warehouse operations: SQL scripts, additional table loads, release diffs and the star schema."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import assert_same_rows, create_clinical_dfs, collect_tuples
from wardlight.__main__ import main
from wardlight.plans import load, scripts, star, versions
from wardlight.schemas import CLINICAL_TABLES
from wardlight.sources.tables import read_clinical, read_tables, write_tables
from wardlight.sources.warehouse import Warehouse, register_views


def create_tables_with_patients(spark, *patient_ids, **table_rows):
    return create_clinical_dfs(
        spark,
        patients=[{"patient_id": patient_id} for patient_id in patient_ids],
        **table_rows,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    loaded = Warehouse(spark, str(tmp_path / "warehouse"))
    loaded.replace(create_tables_with_patients(spark, "a", "b"))
    return loaded


def test_split_statements_ignores_semicolons_in_comments_and_quotes():
    statements = [
        r"SELECT 'a;\';', ';' AS `b;`",
        "-- it's; here\nSELECT r'\\'",
        'SELECT /* ; /* ; */ ; */ ";"',
    ]
    assert (
        scripts.split_statements(";\n".join(statements) + ";; -- done; really")
        == statements
    )


def test_script_resolves_its_own_views_and_stops_on_first_failure(
    spark, warehouse, tmp_path
):
    session = spark.newSession()
    script = tmp_path / "script.sql"
    register_views(create_tables_with_patients(session, "temporary"))
    script.write_text(
        "CREATE TEMP VIEW ids AS TABLE patients; DESC ids; SELECT patient_id FROM ids ORDER BY 1 DESC"
    )
    desc_result, select_result = scripts.run_script(
        session, warehouse.folder, str(script)
    )
    assert desc_result.rows.first().col_name == "patient_id" and collect_tuples(
        select_result.rows
    ) == [("b",), ("a",)]
    assert session.catalog.currentDatabase() == "default"

    script.write_text(
        "SELECT raise_error('a made-up failure') FROM patients; CREATE VIEW too_late AS SELECT 1 AS one"
    )
    with pytest.raises(Exception, match="made-up failure"):
        scripts.run_script(spark, warehouse.folder, str(script))
    assert not spark.catalog.tableExists(f"{warehouse.database}.too_late")
    for warehouse_dir, script_path in [
        (str(tmp_path), script),
        (warehouse.folder, tmp_path / "absent.sql"),
    ]:
        with pytest.raises(FileNotFoundError):
            scripts.run_script(spark, warehouse_dir, str(script_path))


def test_cli_queries_updated_warehouse(spark, warehouse, tmp_path, capsys):
    warehouse.append(create_tables_with_patients(spark, "appended"), "monday")
    (tmp_path / "script.sql").write_text(
        "SELECT upper(patient_id) FROM v_patient_summary; -- all"
    )
    main(["sql", warehouse.folder, "TABLE patients"])
    main(["script", warehouse.folder, str(tmp_path / "script.sql")])
    stdout = capsys.readouterr().out
    assert "appended" in stdout and "APPENDED" in stdout


def test_additional_tables_load_alongside_existing_tables(spark, warehouse, tmp_path):
    wards = spark.sql(
        "SELECT * FROM VALUES (1, double('NaN')), (1, 2D), (NULL, NULL) AS t(`ward no.`, beds)"
    )
    write_tables({"wards": wards, "closed": wards.limit(0)}, str(tmp_path / "lists"))
    load_report = load.load_every_table(
        spark, str(tmp_path / "lists"), warehouse.folder, str(tmp_path / "report")
    )
    expected = [("wards", "ward no.", 1, 3, 1, 3), ("wards", "beds", 2, 3, 2, 3)]
    assert_same_rows(
        load_report, expected + [("closed", *row[1:3], 0, 0, 0) for row in expected]
    )
    assert (
        Warehouse.open(spark, warehouse.folder)
        .sql("SELECT * FROM patients, wards")
        .count()
        == 6
    )


def test_release_diff_matches_reference_implementation(
    spark, as_on_a_cluster, awkward_dir, tmp_path
):
    def group_rows_by_key(df):
        grouped = defaultdict(list)
        for row in collect_tuples(df):
            grouped[row[0]].append(tuple(map(repr, row)))
        return grouped

    warehouse_dir = str(tmp_path / "warehouse")
    log_dir = str(tmp_path / "log")
    changes = collect_tuples(
        versions.compare_warehouse_versions(spark, awkward_dir, warehouse_dir, log_dir)
    )
    old_tables = read_clinical(spark, awkward_dir)
    new_tables = Warehouse.open(spark, warehouse_dir).clinical_tables()
    expected = []
    for table in CLINICAL_TABLES:
        before = group_rows_by_key(old_tables[table.name])
        after = group_rows_by_key(new_tables[table.name])
        for key in {*before, *after}:
            old, new = before[key], after[key]
            if Counter(old) != Counter(new):
                columns = [
                    name
                    for name, a, b in zip(table.columns, zip(*old), zip(*new))
                    if set(a) != set(b)
                ]
                change_type = (
                    "changed" if old and new else "added" if new else "removed"
                )
                changed_columns = (
                    ",".join(columns) if change_type == "changed" else None
                )
                expected.append(
                    (table.name, key, change_type, len(old), len(new), changed_columns)
                )
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(changes, expected)
    logged_count = sum(
        row.n_old + row.n_new
        for log in read_tables(spark, log_dir).values()
        for row in log.collect()
    )
    assert logged_count == sum(row[3] + row[4] for row in expected)


def test_release_diff_groups_null_keys_and_is_empty_for_same_release(
    spark, warehouse, tmp_path
):
    for values in ([None, 1.0], [float("nan"), 1.0]):
        observations = [{"value": value} for value in values]
        warehouse.replace(
            create_tables_with_patients(
                spark, *["a"] * warehouse.release, observations=observations
            )
        )
    changes = versions.compare_releases(
        spark, warehouse.folder, 2, 3, str(tmp_path / "log")
    )
    expected = [
        ("patients", "a", "changed", 1, 2, ""),
        ("observations", None, "changed", 2, 2, "value"),
    ]
    assert_same_rows(changes, expected)
    assert versions.compare_releases(
        spark, warehouse.folder, 3, 3, str(tmp_path / "log")
    ).isEmpty()


def test_surrogate_keys_are_stable_across_refreshes_and_never_reused(spark, tmp_path):
    star_warehouse = Warehouse(spark, str(tmp_path))
    visits = [
        ("1", "m", "wellness", "2020-02-29"),
        ("2", "a", None, "2021-02-29"),
        ("3", None, "emergency", None),
    ]
    visits = [
        dict(
            zip(
                ["encounter_id", "patient_id", "encounter_class", "encounter_start"],
                row,
            )
        )
        for row in visits
    ]
    star.publish_star(
        create_tables_with_patients(spark, "m", "m", "z", None, encounters=visits[:2]),
        star_warehouse,
    )
    columns = ["encounter_id", "patient_key", "code_key", "event_day"]
    expected = [("1", 1, 1, date(2020, 2, 29)), ("2", 0, 0, None)]
    assert_same_rows(star_warehouse.table("fact_encounters").select(*columns), expected)
    star.publish_star(
        create_tables_with_patients(spark, "a", "m", encounters=visits), star_warehouse
    )
    keys = star_warehouse.table(star.PATIENT_DIMENSION).select(
        "patient_id", "patient_key"
    )
    assert_same_rows(keys, [(None, 0), ("m", 1), ("z", 2), ("a", 3)])
    assert_same_rows(
        star_warehouse.table("fact_encounters").select(*columns[:3]),
        [("1", 1, 1), ("2", 3, 0), ("3", 0, 2)],
    )


def test_each_source_row_becomes_one_fact_referencing_its_patient(
    spark, as_on_a_cluster, awkward_dir, tmp_path
):
    facts = star.publish_star_schema(spark, awkward_dir, str(tmp_path)).collect()
    tables = Warehouse.open(spark, str(tmp_path)).clinical_tables()
    known_ids = {row.patient_id for row in tables["patients"].collect()}
    initial_ids = {
        row.patient_id
        for row in read_clinical(spark, awkward_dir)["patients"].collect()
    }
    expected = [
        (
            table_name,
            row[0],
            row.patient_id if row.patient_id in known_ids else None,
            row[code_column],
        )
        for table_name, code_column in star.CODE_COLUMNS.items()
        for row in tables[table_name].collect()
    ]
    assert_same_rows(
        [
            (fact.table_name, fact.record_id, fact.patient_id, fact.code)
            for fact in facts
        ],
        expected,
    )
    for fact in facts:
        assert (fact.patient_key == 0, fact.code_key == 0) == (
            fact.patient_id is None,
            fact.code is None,
        )
        assert fact.first_patient_key == (
            fact.patient_key if fact.patient_id in initial_ids - {None} else None
        )
