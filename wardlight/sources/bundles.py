"""Read and write FHIR bundle files.

Bundles are read as text, so that malformed ones can be quarantined unchanged. The declared schema is
applied by `wardlight.operators.ingest.decode`.
"""

import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from wardlight.sources import files

_NDJSON_FOLDER = "bundles.ndjson"
_BYTES_PER_TASK = 128 * 1024 * 1024


def _scan(
    spark: SparkSession, source: str, whole_files: bool, may_be_empty: bool = False
) -> DataFrame:
    files.require_path_exists(spark, source, "bundle files")
    reader = spark.read.schema("payload string")
    text_df = reader.text(str(source), wholetext=whole_files, recursiveFileLookup=True)
    if not may_be_empty and not files.has_files(text_df):
        raise FileNotFoundError(f"No bundle files at {source}")
    return text_df.select(col("_metadata.file_path").alias("source_file"), "payload")


def _list_nonempty_files(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per non-empty file. Files are not opened unless `content` is selected."""
    return spark.read.format("binaryFile").load(str(source), recursiveFileLookup=True)


def _read_hidden_files(
    spark: SparkSession, hidden_files: Sequence[files.HiddenFile]
) -> DataFrame:
    """Read hidden files on the executors with PyArrow, because Spark's readers skip them."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["source_file"].to_pylist():
                fs, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
                with fs.open_input_stream(path) as stream:
                    yield pa.record_batch(
                        {"source_file": [uri], "payload": [stream.read()]}
                    )

    uris_df = spark.createDataFrame(
        pa.table({"source_file": [file.uri for file in hidden_files]})
    )
    num_partitions = min(len(hidden_files), spark.sparkContext.defaultParallelism)
    payloads_df = uris_df.repartition(num_partitions).mapInArrow(
        read_files, "source_file string, payload binary"
    )
    return payloads_df.withColumn("payload", col("payload").cast("string"))


def read_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Read an NDJSON file, folder or glob pattern as one (source_file, payload) row per line."""
    return _scan(spark, source, whole_files=False)


def read_bundle_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read multiline bundles as one (source_file, payload) row per file.

    File names come from an external system, so those starting with '_' or '.' are included.
    """
    hidden_files = files.list_hidden_files(spark, source)
    documents_df = _scan(
        spark, source, whole_files=True, may_be_empty=bool(hidden_files)
    )
    parallelism = spark.sparkContext.defaultParallelism
    sizes_df = (
        _list_nonempty_files(spark, source)
        .select("_metadata.file_path", "length")
        .coalesce(parallelism)
    )
    # Spark packs only about 30 files into a task, however small, and each task writes its own output files.
    num_partitions = max(
        parallelism, (sizes_df.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_TASK
    )
    # Scans skip zero-byte files, so identify them as the listed files that have no size row.
    empty_files_df = files.list_input_files(documents_df).subtract(
        sizes_df.select("file_path")
    )
    visible_df = documents_df.coalesce(num_partitions).union(
        empty_files_df.withColumn("payload", lit(""))
    )
    if not hidden_files:
        return visible_df
    return visible_df.filter(~col("source_file").rlike("/[._][^/]*$")).union(
        _read_hidden_files(spark, hidden_files)
    )


def write_bundles(df: DataFrame, folder: str) -> str:
    """Overwrite the NDJSON files in `folder` with the `payload` column and return their path."""
    path = files.join(folder, _NDJSON_FOLDER)
    df.select("payload").write.mode("overwrite").text(path)
    return path


def compute_fingerprint(
    spark: SparkSession, source: str, include_hidden: bool = False
) -> str:
    """Return a digest of the file paths, sizes and modification times, without reading file contents."""
    files.require_path_exists(spark, source, "bundle files")
    files_df = _list_nonempty_files(spark, source)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    hidden_checksum = (
        zlib.crc32(repr(sorted(files.list_hidden_files(spark, source))).encode())
        if include_hidden
        else None
    )
    return files_df.agg(
        concat_ws("_", count("*"), F.hex(digest), lit(hidden_checksum))
    ).first()[0]
