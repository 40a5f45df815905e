"""Helpers for file listings and small control files on any file system that Spark supports.

This is the only module that uses the Hadoop FileSystem API. It never reads or writes table data.
"""

import json
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Matches hidden file names, excluding Hadoop's _SUCCESS markers and .crc checksums.
_HIDDEN_DATA_PATTERN = re.compile(r"(?!_SUCCESS$|\..*\.crc$)[._]")


class HiddenFile(NamedTuple):
    """A file that Spark's readers skip because its name starts with '_' or '.'."""

    uri: str
    length: int
    modified: int


def join(folder: str, *parts: str) -> str:
    """Append path segments to `folder`, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_path_exists(spark: SparkSession, pattern: str, description: str) -> None:
    """Raise FileNotFoundError if nothing matches the path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"No {description} at {pattern}")


def has_files(df: DataFrame) -> bool:
    """Return whether `df` has any input files, including empty ones."""
    return len(df._jdf.inputFiles()) > 0


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, including the empty ones that the scan skips."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    # Match the format of `_metadata.file_path`, which omits an empty host.
    return paths_df.selectExpr("replace(value, ':///', ':/') AS path")


def list_hidden_files(spark: SparkSession, pattern: str) -> list[HiddenFile]:
    """Recursively list the files at a path or glob pattern whose names start with '_' or '.'.

    Hadoop markers and checksums are excluded, as are hidden subfolders, which hold in-progress writes.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    root_depth = fs.makeQualified(hadoop_path).depth()
    statuses = list(fs.globStatus(hadoop_path) or [])
    while fs.globStatus(_get_filesystem_and_path(spark, join(pattern, "*"))[1]):
        statuses += fs.globStatus(
            _get_filesystem_and_path(spark, join(pattern, "[._]*"))[1]
        )
        pattern = join(pattern, "*")
    hidden_files = []
    for status in statuses:
        path = status.getPath()
        *folders, name = path.toUri().getPath().split("/")[root_depth:]
        if (
            status.isFile()
            and _HIDDEN_DATA_PATTERN.match(name)
            and not any(f.startswith(("_", ".")) for f in folders[1:])
        ):
            hidden_files.append(
                HiddenFile(
                    path.toUri().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return hidden_files


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def write_json(
    spark: SparkSession, path: str, content: Any, overwrite: bool = True
) -> None:
    """Write a small JSON file to a hidden temp path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()
    rename_enum = hadoop.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(temp_path, hadoop_path, options)


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a scratch folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
