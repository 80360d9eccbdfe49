"""Read folders of fetched files into the landing tables consumed by the loaders.

A file's fetch time is its modification time in UTC. Its fetch number is a hash of that time and
its path, so a rewritten file counts as a new fetch.

Each function reads in batch mode, or as a stream if given a reader from :func:`create_stream_reader`.
A stream processes each path once, so each fetch needs its own folder: ``FETCH/MONTH/FORMAT-CUTOFF.txt``.
Spark's file streams also skip zero-byte files; use :func:`empty_fetches` to read those.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    timestamp_add,
    unix_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from ladderlake.functions.dates import MONTH_PATTERN
from ladderlake.paths import SharedPath

Reader = DataFrameReader | DataStreamReader | None


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that picks up incoming files regardless of their age."""
    # By default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _relative_path(url_column: str, root: SharedPath) -> Column:
    encoded_path = regexp_replace(url_column, r"\A[^/]*(?://[^/]*)?", "")
    absolute_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(absolute_path, lit(len(root.absolute().rstrip("/")) + 2)).alias(
        "file_path"
    )


def _find_empty_files(files: DataFrame, root: SharedPath, options: dict) -> DataFrame:
    """Find the zero-byte files that Spark lists but returns no rows for, without opening any file."""
    spark = files.sparkSession
    listed_files = spark.createDataFrame(
        pa.table({"url": pa.array(files.inputFiles(), pa.string())})
    )
    non_empty_files = spark.read.load(str(root), "binaryFile", **options)
    empty_files = listed_files.select(_relative_path("url", root)).subtract(
        non_empty_files.select(_relative_path("_metadata.file_path", root))
    )
    paths = empty_files.toArrow()["file_path"]
    modified_times = pa.array(
        [(root / path).modified_micros() for path in paths.to_pylist()], pa.int64()
    )
    return spark.createDataFrame(
        pa.table({"file_path": paths, "micros": modified_times})
    )


def _read_landed_files(
    spark: SparkSession, folder: str, pattern: str, reader: Reader, only_empty: bool
) -> DataFrame:
    root = SharedPath(spark, folder)
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    files = (reader or spark.read).options(**options).text(folder, wholetext=True)
    fetches = files.select(
        _relative_path("_metadata.file_path", root),
        unix_micros("_metadata.file_modification_time").alias("micros"),
        col("value").alias("text"),
    )
    if not files.isStreaming:
        empty_files = _find_empty_files(files, root, options).withColumn(
            "text", lit("")
        )
        fetches = empty_files if only_empty else fetches.unionByName(empty_files)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return fetches.select(
        xxhash64("file_path", "micros").alias("fetch_number"),
        timestamp_add("MICROSECOND", "micros", epoch).alias("fetched_at"),
        "file_path",
        "text",
    )


def read_document_files(
    spark: SparkSession, folder: str, reader: Reader = None, only_empty: bool = False
) -> DataFrame:
    """Read ``ID.json`` files recursively as ``creature_docs``. Other names get a null ``requested_id``."""
    requested_id = regexp_extract("file_path", r"(?:\A|/)([0-9]+)\.json\z", 1).try_cast(
        "bigint"
    )
    return _read_landed_files(spark, folder, "*.json", reader, only_empty).select(
        col("fetch_number").alias("fetch_id"),
        "fetched_at",
        requested_id.alias("requested_id"),
        col("text").alias("payload"),
    )


def read_report_files(
    spark: SparkSession, folder: str, reader: Reader = None, only_empty: bool = False
) -> DataFrame:
    """Read ``MONTH/FORMAT-CUTOFF.txt`` files recursively as ``usage_reports``."""
    report_path = regexp_replace(
        "file_path", rf"(?s)\A.*/(?={MONTH_PATTERN}/[^/]*\z)", ""
    )
    return _read_landed_files(spark, folder, "*.txt", reader, only_empty).select(
        col("fetch_number").alias("report_id"),
        "fetched_at",
        report_path.alias("file_path"),
        col("text").alias("report_text"),
    )


def read_index_files(
    spark: SparkSession, folder: str, reader: Reader = None, only_empty: bool = False
) -> DataFrame:
    """Read ``*.html`` files recursively as ``index_pages``."""
    return _read_landed_files(spark, folder, "*.html", reader, only_empty).select(
        col("fetch_number").alias("page_id"), "fetched_at", col("text").alias("html")
    )


FILE_READERS = {
    "creature_docs": read_document_files,
    "usage_reports": read_report_files,
    "index_pages": read_index_files,
}


def empty_fetches(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the landing table's rows for the zero-byte files in the folder."""
    return FILE_READERS[table](spark, folder, only_empty=True)
