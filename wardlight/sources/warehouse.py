"""Parquet warehouse stored in one directory and registered in the Spark catalog with three views.

Data files are immutable. A load or update writes a new part for each changed table, then commits a
small release manifest listing the parts and files of every table. A job that fails midway therefore
has no visible effect, and an update rewrites only the files that contain changed rows. Other sessions
can also register the tables from the manifests, so no metastore is needed. A warehouse supports only
one writer at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.frames import sql_literal
from wardlight.scaling import layout
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.screening import sparse_join
from wardlight.scaling.skew import find_hot_keys
from wardlight.schemas import CLINICAL_TABLES, TABLE_NAMES, Tables, apply_schema
from wardlight.sources import files
from wardlight.sources.tables import read_clinical, table_path

VIEW_NAMES = ("v_patient_summary", "v_diabetes_cohort", "v_a1c_trend")
# Column added by `Warehouse.find` that holds each row's source file path.
FILE_COLUMN = "stored_in"

ProgressCallback = Callable[[str], None]

_CLINICAL_TABLES_BY_NAME = {table.name: table for table in CLINICAL_TABLES}
# Most queries on observations filter on one lab, so sorting enables Parquet page skipping.
_SORT_COLUMN_BY_TABLE = {"observations": "loinc_code"}
# Paths start at the part directory so the warehouse can be relocated. Linked files keep their absolute path.
_RELATIVE_FILE_PATH_EXPR = (
    "regexp_replace(_metadata.file_path, '^.*/(?=release-[0-9]{8}-[0-9a-f]{8}/)', '')"
)


@dataclass(frozen=True)
class TablePatch:
    """Inserts and deletes for a table. `removed` holds the keys to delete and their `FILE_COLUMN`, from `find`."""

    added: DataFrame
    removed: DataFrame | None = None


@dataclass(frozen=True)
class KeyClusteredTable:
    """Full table contents, to be clustered by key so that `find` reads only the matching key ranges.

    If `distinct` is set, rows are deduplicated on write.
    """

    rows: DataFrame
    keys: Sequence[str]
    distinct: bool = False


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot in a release: the files under `linked` and `parts`, excluding those in `dropped`."""

    folder: str
    columns: str
    linked: str | None = None
    parts: Sequence[str] = ()
    dropped: Sequence[str] = ()
    buckets: int | None = None
    keys: Sequence[str] = ()
    ranges: int = 1

    def holds(self, file_expr: str) -> str:
        """Return a SQL predicate that checks whether a data file belongs to this version."""
        in_part = _build_in_predicate(
            f"substring_index({file_expr}, '/', 1)", self.parts
        )
        return f"({in_part} OR {file_expr} NOT LIKE 'release-%') AND NOT {_build_in_predicate(file_expr, self.dropped)}"


@dataclass(frozen=True)
class StagedTable:
    """Full table contents written by `Warehouse.stage` but not yet published in a release."""

    rows: DataFrame
    version: _TableVersion


TableChange = DataFrame | KeyClusteredTable | TablePatch | StagedTable


def _build_in_predicate(expression: str, values: Collection[str]) -> str:
    return (
        f"{expression} IN ({', '.join(map(sql_literal, values))})"
        if values
        else "false"
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores.")
    return name


def _build_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _load_view_query(name: str, database: str | None) -> str:
    template = (
        resources.files(__package__).joinpath("views", f"{name}.sql").read_text("utf-8")
    )
    return template.replace("{database}.", f"{database}." if database else "")


def register_views(tables: Tables) -> None:
    """Register the four clinical DataFrames and the three views as temporary views, without writing data."""
    for name in TABLE_NAMES:
        tables[name].createOrReplaceTempView(name)
    for name in VIEW_NAMES:
        statement = f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{_load_view_query(name, None)}"
        tables["patients"].sparkSession.sql(statement)


class Warehouse:
    """A warehouse directory and the catalog database that exposes it.

    The default database name is derived from the directory path. `release` is the current release number.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        digest = hashlib.sha256(self.folder.encode()).hexdigest()[:12]
        self.database = _validate_identifier(database or f"wardlight_{digest}")
        manifest_paths = files.glob_paths(
            spark, files.join(self.folder, "_releases", "*.json")
        )
        self.release = (
            int(manifest_paths[-1].rsplit("/", 1)[-1].removesuffix(".json"))
            if manifest_paths
            else 0
        )
        self._versions, self._deliveries = (
            self._read_release(self.release) if manifest_paths else ({}, [])
        )
        self._registered: dict[str, _TableVersion] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, database: str | None = None
    ) -> "Warehouse":
        """Register an existing warehouse in this session. Raise FileNotFoundError if none has been loaded."""
        warehouse = cls(spark, folder, database)
        if not warehouse.table_names:
            raise FileNotFoundError(f"No loaded warehouse in {folder}")
        warehouse._register()
        return warehouse

    @property
    def table_names(self) -> list[str]:
        """Table names in the current release; empty before the first load."""
        return list(self._versions)

    def has_delivery(self, delivery: str) -> bool:
        """Return whether this delivery has been applied since the last full load."""
        return delivery in self._deliveries

    def table(self, name: str) -> DataFrame:
        """Return the named table or view from the catalog."""
        return self.spark.table(f"{self.database}.{_validate_identifier(name)}")

    def clinical_tables(self) -> dict[str, DataFrame]:
        """Return the four clinical tables, keyed by name."""
        return {name: self.table(name) for name in TABLE_NAMES}

    def table_at(self, name: str, release: int, unlike: int | None = None) -> DataFrame:
        """Read a table as of `release`, optionally excluding files that are also in release `unlike`."""
        version = self._read_release(release)[0][name]
        df = self._scan(version, self._locations(version))
        other_version = self._read_release(unlike)[0].get(name) if unlike else None
        if other_version and other_version.folder == version.folder:
            df = df.filter(f"NOT ({other_version.holds(FILE_COLUMN)})")
        return df.drop(FILE_COLUMN)

    def digest(self, release: int) -> str:
        """Return a fingerprint of a release's table versions that is unique across warehouses."""
        return hashlib.sha256(
            repr(sorted(self._read_release(release)[0].items())).encode()
        ).hexdigest()[:32]

    def only_grew(self, name: str, since: int) -> bool:
        """Return whether a table has been append-only, retaining every file from release `since`."""
        previous = self._read_release(since)[0][name]
        current = self._versions[name]
        return previous.folder == current.folder and set(previous.dropped) == set(
            current.dropped
        )

    def find(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the table rows that match `keys_df` on all of its columns, with their `FILE_COLUMN`."""
        version = self._versions[name]
        affected_ranges = layout.get_affected_ranges(
            keys_df, version.keys, version.ranges
        )
        folders = [
            layout.list_range_folders(self.spark, path, version.ranges, affected_ranges)
            for path in self._locations(version)
        ]
        return sparse_join(
            self._scan(version, sum(folders, [])), keys_df, keys_df.columns, "left_semi"
        )

    def sql(self, query: str) -> DataFrame:
        """Run a query in which unqualified names resolve to this warehouse's tables and views.

        The names are bound as CTEs so that temporary views cannot shadow them.
        """
        ctes = [
            f"{name} AS (TABLE {self.database}.{name})"
            for name in (*self._versions, *VIEW_NAMES)
        ]
        return self.spark.sql(
            f"WITH {', '.join(ctes)} (\n{query.strip().rstrip(';')}\n)"
        )

    def replace(
        self,
        tables: Tables,
        buckets: int | None = None,
        progress: ProgressCallback | None = None,
        keep: Collection[str] = (),
    ) -> None:
        """Replace the warehouse contents with `tables`, retaining the existing tables named in `keep`.

        `tables` must include the four clinical tables. With `buckets`, these are bucketed by patient
        so that per-patient queries avoid a shuffle. Leave it unset if the data is skewed toward one
        patient ID, since each bucket is read by a single task. `progress` is called with each table's
        name before it is written.
        """
        missing = [name for name in TABLE_NAMES if name not in tables]
        if missing:
            raise FileNotFoundError(f"Cannot load a warehouse without {missing}")
        retained_versions = {
            name: version for name, version in self._versions.items() if name in keep
        }
        self._publish(
            retained_versions | self._write_all(tables, progress, buckets),
            deliveries=[],
        )

    def link(self, tables_dir: str) -> None:
        """Replace the warehouse contents with references to the flat tables in `tables_dir`, without copying.

        The tables must have the declared types and must not change. The warehouse never writes to them.
        """
        folder = files.qualify_path(self.spark, tables_dir)
        versions = {
            name: replace(self._new_version(name, df), linked=table_path(folder, name))
            for name, df in read_clinical(self.spark, folder).items()
        }
        self._publish(versions, deliveries=[])

    def stage(self, name: str, content: DataFrame | KeyClusteredTable) -> StagedTable:
        """Write a table before `update` publishes it, so that other tables can be derived from its files."""
        version = self._write_all({name: content}, None)[name]
        return StagedTable(
            self._scan(version, self._locations(version)).drop(FILE_COLUMN), version
        )

    def update(
        self,
        changes: Mapping[str, TableChange],
        outdated: Collection[str] = (),
        progress: ProgressCallback | None = None,
        delivery: str | None = None,
    ) -> None:
        """Atomically patch, replace or add tables, drop the `outdated` tables and record the `delivery`."""
        retained_versions = {
            name: version
            for name, version in self._versions.items()
            if name not in outdated
        }
        deliveries = (
            [*self._deliveries, delivery]
            if delivery and not self.has_delivery(delivery)
            else self._deliveries
        )
        self._publish(
            retained_versions | self._write_all(changes, progress), deliveries
        )

    def append(
        self, tables: Tables, delivery: str, outdated: Collection[str] = ()
    ) -> None:
        """Append a delivery's rows, unless that delivery has already been applied."""
        if not self.has_delivery(delivery):
            self.update(
                {name: TablePatch(df) for name, df in tables.items()},
                outdated,
                delivery=delivery,
            )

    def rejects_folder(self) -> str:
        """Return the directory for input rejected while preparing the next release."""
        return files.join(self.folder, "rejects", f"{self.release + 1:08d}")

    def superseded_folders(self) -> list[str]:
        """List part directories not referenced by the current release, for a retention policy to remove."""
        active_paths = {
            path
            for version in self._versions.values()
            for path in self._locations(version)
        }
        all_paths = files.glob_paths(
            self.spark, files.join(self.folder, "tables", "*", "*", "*")
        )
        return [folder for folder in all_paths if folder not in active_paths]

    def superseded_files(self) -> list[str]:
        """List files in active parts whose rows an update has rewritten to a later part."""
        dropped = (
            (version, file)
            for version in self._versions.values()
            for file in version.dropped
        )
        return [
            files.join(self.folder, v.folder, file)
            for v, file in dropped
            if file.startswith("release-")
        ]

    def _read_release(self, release: int) -> tuple[dict[str, _TableVersion], list[str]]:
        manifest = files.read_json(
            self.spark, files.join(self.folder, "_releases", f"{release:08d}.json")
        )
        if manifest is None:
            raise FileNotFoundError(f"No release {release} in {self.folder}")
        return {
            name: _TableVersion(**version)
            for name, version in manifest["tables"].items()
        }, manifest["deliveries"]

    def _locations(self, version: _TableVersion) -> list[str]:
        part_paths = [
            files.join(self.folder, version.folder, part) for part in version.parts
        ]
        return [version.linked, *part_paths] if version.linked else part_paths

    def _scan(self, version: _TableVersion, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(version.columns).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.selectExpr(
            "*", f"{_RELATIVE_FILE_PATH_EXPR} AS {FILE_COLUMN}"
        ).filter(version.holds(FILE_COLUMN))

    def _unique_name(self) -> str:
        return f"{self.release + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _new_version(self, name: str, df: DataFrame) -> _TableVersion:
        schema_ddl = _build_schema_ddl(
            apply_schema(df, _CLINICAL_TABLES_BY_NAME[name])
            if name in _CLINICAL_TABLES_BY_NAME
            else df
        )
        return _TableVersion(
            files.join("tables", _validate_identifier(name), self._unique_name()),
            schema_ddl,
        )

    def _write_all(
        self,
        changes: Mapping[str, TableChange],
        progress: ProgressCallback | None,
        buckets: int | None = None,
    ) -> dict[str, _TableVersion]:
        def write_table(name: str) -> _TableVersion:
            if progress:
                progress(name)
            match changes[name]:
                case TablePatch() as patch if name in self._versions:
                    return self._patch(name, self._versions[name], patch)
                case StagedTable(_, version):
                    return version
                case KeyClusteredTable(df, keys, distinct):
                    version = replace(
                        self._new_version(name, df),
                        keys=keys,
                        ranges=layout.compute_range_count(df),
                    )
                    return self._add_part(name, version, df, distinct)
                case TablePatch(df) | df:
                    version = replace(
                        self._new_version(name, df),
                        buckets=buckets if name in _CLINICAL_TABLES_BY_NAME else None,
                    )
            return self._add_part(name, version, df)

        return parallel_map(self.spark, write_table, changes)

    def _patch(
        self, name: str, version: _TableVersion, patch: TablePatch
    ) -> _TableVersion:
        """Apply a copy-on-write patch: write the added rows plus the remaining rows of files with deleted keys."""
        deletes_df = patch.removed
        affected_files = (
            []
            if deletes_df is None
            else sorted(
                row[0] for row in deletes_df.select(FILE_COLUMN).distinct().collect()
            )
        )
        if not affected_files:
            return (
                version
                if patch.added.isEmpty()
                else self._add_part(name, version, patch.added)
            )
        affected_df = (
            self._scan(version, self._locations(version))
            .filter(_build_in_predicate(FILE_COLUMN, affected_files))
            .drop(FILE_COLUMN)
        )
        delete_keys_df = deletes_df.drop(FILE_COLUMN).distinct()
        retained_df = sparse_join(
            affected_df, delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        pruned_version = replace(version, dropped=[*version.dropped, *affected_files])
        return self._add_part(
            name, pruned_version, retained_df.unionByName(patch.added)
        )

    def _add_part(
        self, name: str, version: _TableVersion, df: DataFrame, distinct: bool = False
    ) -> _TableVersion:
        if name in _CLINICAL_TABLES_BY_NAME:
            df = apply_schema(df, _CLINICAL_TABLES_BY_NAME[name])
        part = f"release-{self._unique_name()}"
        path = files.join(self.folder, version.folder, part)
        if version.buckets:
            self._write_buckets(df, path, version.buckets)
        else:
            sorted_df = (
                df.sortWithinPartitions(_SORT_COLUMN_BY_TABLE[name])
                if name in _SORT_COLUMN_BY_TABLE
                else df
            )
            layout.write_ranges(sorted_df, path, version.keys, version.ranges, distinct)
        return replace(version, parts=[*version.parts, part])

    def _write_buckets(self, df: DataFrame, path: str, buckets: int) -> None:
        # Rows with a hot patient key skip the shuffle, so each task holding them adds a file to that bucket.
        is_hot = find_hot_keys(df, ["patient_id"]).include(["patient_id"])
        partitioned_df = (
            df.filter(~is_hot)
            .repartition(buckets, "patient_id")
            .union(df.filter(is_hot))
        )
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        self._create_database()
        staging_table = f"{self.database}.incoming_{uuid.uuid4().hex}"
        writer = (
            partitioned_df.write.option("path", path)
            .bucketBy(buckets, "patient_id")
            .sortBy("patient_id")
        )
        writer.saveAsTable(staging_table, format="parquet", mode="overwrite")
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _publish(
        self, versions: dict[str, _TableVersion], deliveries: list[str]
    ) -> None:
        path = files.join(self.folder, "_releases", f"{self.release + 1:08d}.json")
        manifest = {
            "tables": {name: asdict(version) for name, version in versions.items()},
            "deliveries": deliveries,
        }
        # Fails if another job has published since this one read the warehouse.
        files.write_json(self.spark, path, manifest, overwrite=False)
        dropped_tables = self._versions.keys() - versions.keys()
        self.release, self._versions, self._deliveries = (
            self.release + 1,
            versions,
            deliveries,
        )
        self._register()
        for name in dropped_tables:
            self._unregister(name)

    def _create_database(self) -> None:
        location = sql_literal(files.join(self.folder, "_database"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )

    def _unregister(self, name: str) -> None:
        qualified_name = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            return
        table_type = self.spark.catalog.getTable(qualified_name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{qualified_name} is not a warehouse table; dropping it would delete its data."
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )

    def _register_folder(
        self, name: str, version: _TableVersion, location: str
    ) -> None:
        bucket_clause = f"CLUSTERED BY (patient_id) SORTED BY (patient_id) INTO {version.buckets} BUCKETS"
        self._unregister(name)
        self.spark.sql(
            f"CREATE TABLE {self.database}.{name} ({version.columns}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') {bucket_clause if version.buckets else ''}"
            f" LOCATION {sql_literal(location)}"
        )

    def _register_table(self, name: str, version: _TableVersion) -> None:
        """Register a single directory as a table, or several as a view that prunes files before opening them."""
        first_path, *other_paths = self._locations(version)
        if not other_paths:
            self._register_folder(name, version, first_path)
            return
        folders = {f"{name}__parts": files.join(self.folder, version.folder)}
        if version.linked:
            folders[f"{name}__linked"] = version.linked
        for backing_table, location in folders.items():
            self._register_folder(backing_table, version, location)
        scans = [
            f"SELECT * FROM {self.database}.{backing_table} WHERE {version.holds(_RELATIVE_FILE_PATH_EXPR)}"
            for backing_table in folders
        ]
        self._unregister(name)
        self.spark.sql(
            f"CREATE VIEW {self.database}.{name} AS {' UNION ALL '.join(scans)}"
        )

    def _register(self) -> None:
        """Sync the catalog with the current release."""
        self._create_database()
        changed_versions = {
            name: version
            for name, version in self._versions.items()
            if version != self._registered.get(name)
        }
        for name, version in changed_versions.items():
            self._register_table(name, version)
        if (
            changed_versions.keys() & _CLINICAL_TABLES_BY_NAME.keys()
            and self._versions.keys() >= _CLINICAL_TABLES_BY_NAME.keys()
        ):
            for name in VIEW_NAMES:
                view = f"{self.database}.{name}"
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")
                self.spark.sql(
                    f"CREATE VIEW {view} AS\n{_load_view_query(name, self.database)}"
                )
        self._registered = self._versions
