"""Read and write the landing folder, which holds one file per JSON export.

Files are named like ``7.json`` or ``7_2025-01-06T03_17_32.json``. The number is the ``file_id``,
which orders the exports. If the name has no timestamp, ``fetched_at`` falls back to the file's
modification time. A path to a single file, with any name, is also accepted in place of the folder.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from voltledger.functions.columns import with_pushdown_barrier
from voltledger.operators.joins import lookup_join
from voltledger.session import session_defaults
from voltledger.sources.exports import export_records
from voltledger.sources.files import SharedPath, TemporaryFolder, list_input_files
from voltledger.sources.large_exports import CHUNK_BYTES, large_export_records
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import FILE_AGE_OPTIONS

# Spark's default file open cost of 4 MB would launch a task for every 32 small exports.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "8k"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_FOLDER_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
_FILE_NAME = r"/(-?[0-9]+)(?:_([^/]+))?\.json$"
_LARGE_FILE_THRESHOLD_CHUNKS = 8

# A DataFrame union would create two streaming sources, each of which would list every file.
_SHARED_SOURCE_SQL = """
    WITH found AS (SELECT * FROM {files})
    SELECT path, modificationTime, content, NULL AS uri, NULL AS length FROM found WHERE is_small
    UNION ALL
    SELECT path, modificationTime, NULL, uri, length FROM found
"""

# Hadoop's S3 URI schemes, which correspond to s3 in Arrow.
_S3_SCHEMES = r"\As3[an]:"

# Substitutions for a timestamp's space and colons in file names. Spark's datetime formatting is
# unsuitable because it converts through the session time zone, which may have DST gaps.
_IN_TIME, _IN_NAME = " :", "T_"


def _arrow_uri(path: SharedPath) -> str:
    return quote(re.sub(_S3_SCHEMES, "s3:", str(path)), safe=":/@")


def _spool(pieces: DataFrame, folder: SharedPath) -> DataFrame:
    """Write each ``body`` to a per-task spool file and replace it with its path and byte range."""
    uri = _arrow_uri(folder)
    range_type = pa.struct(
        {"path": pa.string(), "start": pa.int64(), "length": pa.int64()}
    )

    def spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        path, offset = f"{root}/{uuid.uuid4().hex}", 0
        with fs.open_output_stream(path) as stream:
            for batch in filter(len, batches):
                ranges = []
                for content in (body.as_buffer() for body in batch["body"]):
                    stream.write(content)
                    ranges.append(
                        {"path": path, "start": offset, "length": len(content)}
                    )
                    offset += len(content)
                yield batch.drop_columns("body").append_column(
                    "body", pa.array(ranges, range_type)
                )

    passthrough_ddl = pieces.drop("body").schema.toDDL()
    return pieces.mapInArrow(
        spool_batches,
        f"{passthrough_ddl}, body struct<path string, start long, length long>",
    )


def _write_files(pieces: DataFrame, folder: str, spooled: bool = False) -> None:
    """Concatenate the ``body`` of consecutive rows with the same ``name`` into a file of that name.

    If ``spooled`` is true, each body is read from the byte range recorded by ``_spool``.
    Spark's writers cannot set file names or write empty files. Each file is renamed into place
    once complete, and task retries are idempotent.
    """
    uri = _arrow_uri(SharedPath(pieces.sparkSession, folder).make_folder())

    def read_bodies(fs: FileSystem, bodies: Iterator[pa.Scalar]) -> Iterator[pa.Buffer]:
        if not spooled:
            yield from (body.as_buffer() for body in bodies)
            return
        for path, ranges in groupby(
            (body.as_py() for body in bodies), itemgetter("path")
        ):
            with fs.open_input_file(path) as spool_file:
                for byte_range in ranges:
                    spool_file.seek(byte_range["start"])
                    yield spool_file.read_buffer(byte_range["length"])

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        ensure_dir = cache(fs.create_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["body"])
        )
        for name, chunks in groupby(rows, itemgetter(0)):
            parent = posixpath.dirname(f"{root}/{name}")
            temp_path = f"{parent}/.{uuid.uuid4().hex}.pending"
            ensure_dir(parent)
            with fs.open_output_stream(temp_path) as stream:
                for content in read_bodies(fs, (body for _, body in chunks)):
                    stream.write(content)
            fs.move(temp_path, f"{root}/{name}")
        return iter(())

    pieces.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _file_name(file_id: str) -> Column:
    timestamp = translate(col("fetched_at").cast("string"), _IN_TIME, _IN_NAME)
    return concat(concat_ws("_", file_id, timestamp), lit(".json"))


def land_exports(
    exports: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each ``body`` byte for byte to its own file, from the executors."""
    name = _file_name("file_id")
    path = name if subfolder is None else concat_ws("/", subfolder, name)
    _write_files(
        exports.select(path, coalesce("body", lit(""))).toDF("name", "body"), folder
    )


def land_downloads(chunks: DataFrame, folder: str) -> None:
    """Concatenate each download's chunks into one file, timestamped with the latest ``fetched_at``.

    Chunks are spooled in parallel by the tasks that read them, so only their paths and offsets are
    shuffled and sorted. A file can have only one writer, so a single task then assembles it,
    buffering one chunk at a time.
    """
    fetch_times = chunks.groupBy("download_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    timestamped_chunks = lookup_join(
        chunks.drop("fetched_at"), fetch_times, ["download_id"]
    )
    named_chunks = timestamped_chunks.select(
        _file_name("download_id"), "chunk_id", "content"
    )
    spool_folder = TemporaryFolder(chunks.sparkSession, folder, "_spools")
    try:
        ranges = _spool(named_chunks.toDF("name", "chunk_id", "body"), spool_folder)
        sorted_ranges = ranges.repartition("name").sortWithinPartitions(
            "name", "chunk_id"
        )
        _write_files(sorted_ranges, folder, spooled=True)
    finally:
        spool_folder.remove()


def is_unnumbered_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file with no ID in its name to identify the download."""
    shared_path = SharedPath(spark, path)
    return shared_path.is_file() and not re.search(_FILE_NAME, str(shared_path))


def has_landed_files(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finds any export files at this path."""
    return (
        SharedPath(spark, folder).exists()
        and not list_input_files(_scan_files(spark, folder)).isEmpty()
    )


def _parse_file_names(
    files: DataFrame, folder: str, *columns: Column | str
) -> DataFrame:
    """Select ``file_id`` and ``fetched_at``, parsed from each file name, plus ``columns``."""
    file_id = regexp_extract("path", _FILE_NAME, 1).try_cast("long")
    name_error = raise_error(concat(lit("expected a name like 123.json, not "), "path"))
    fallback_id = (
        lit(1) if SharedPath(files.sparkSession, folder).is_file() else name_error
    )
    name_timestamp = translate(
        regexp_extract("path", _FILE_NAME, 2), _IN_NAME, _IN_TIME
    )
    modified_at = col("modificationTime").cast("timestamp_ntz")
    return files.select(
        coalesce(file_id, fallback_id).alias("file_id"),
        coalesce(name_timestamp.try_cast("timestamp_ntz"), modified_at).alias(
            "fetched_at"
        ),
        *columns,
    )


def _with_bodies(files: DataFrame, folder: str) -> DataFrame:
    return _parse_file_names(files, folder, col("content").cast("string").alias("body"))


def _scan_files(spark: SparkSession, folder: str) -> DataFrame:
    options = {} if SharedPath(spark, folder).is_file() else _FOLDER_OPTIONS
    return spark.read.load(str(folder), "binaryFile", _FILE_SCHEMA, **options)


def _find_empty_files(files: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Find zero-byte files with an anti join, since Spark lists them but reads no rows for them."""
    listed_df = list_input_files(files).withColumn("content", lit(b"")).to(files.schema)
    same_name = substring_index("path", "/", -1) == substring_index("uri", "/", -1)
    return listed_df.join(metadata_df.select("uri"), same_name, "anti").hint(
        "rebalance"
    )


def _without_content(files: DataFrame) -> DataFrame:
    return files.withColumn("uri", col("_metadata.file_path")).drop("content")


def _is_large(chunk_bytes: int) -> Column:
    return col("length") > _LARGE_FILE_THRESHOLD_CHUNKS * chunk_bytes


def _with_uris(metadata_df: DataFrame, folder: str, *columns: Column) -> DataFrame:
    uri = regexp_replace("uri", _S3_SCHEMES, "s3:")
    return _parse_file_names(metadata_df, folder, *columns, uri.alias("uri"), "length")


def read_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id``, ``fetched_at`` and ``body`` per landed file, including empty files."""
    files = _scan_files(spark, folder)
    return _with_bodies(
        files.unionByName(_find_empty_files(files, _without_content(files))), folder
    )


def read_landed_records(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``export_records`` for all landed files, parsing large files in parallel chunks.

    A file is unreadable if any of its rows has a ``file_fault``.
    """
    files = _scan_files(spark, folder)
    is_large = _is_large(chunk_bytes)
    with session_defaults(spark, SMALL_FILE_SETTINGS):
        metadata_df = materialize(_without_content(files))
    has_large_files, duplicate_id = (
        _parse_file_names(metadata_df, folder, "length")
        .groupBy("file_id")
        .agg(F.max("length").alias("length"), count("*").alias("files"))
        .agg(bool_or(is_large), F.min(when(col("files") > 1, col("file_id"))))
        .first()
    )
    if duplicate_id is not None:
        raise ValueError(f"several files in {folder} have the number {duplicate_id}")

    small_files = files.where(~is_large).unionByName(
        _find_empty_files(files, metadata_df)
    )
    records = export_records(_with_bodies(small_files, folder))
    if not has_large_files:
        return records
    large_files = _with_uris(metadata_df.where(is_large), folder)
    return records.unionByName(large_export_records(large_files, chunk_bytes))


def read_empty_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zero-byte landed files, which the streaming source never emits."""
    files = _scan_files(spark, folder)
    return _with_bodies(_find_empty_files(files, _without_content(files)), folder)


def stream_landed_exports(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return a streaming DataFrame of the non-empty files in the landing folder.

    Small files include their ``body``; large files have ``uri`` and ``length`` instead.
    """
    options = _FOLDER_OPTIONS | FILE_AGE_OPTIONS
    files = spark.readStream.load(str(folder), "binaryFile", _FILE_SCHEMA, **options)
    is_large = _is_large(chunk_bytes)
    files = files.withColumns(
        {"uri": col("_metadata.file_path"), "is_small": ~is_large}
    )
    union_df = spark.sql(_SHARED_SOURCE_SQL, files=files)

    # Prevent predicate pushdown, because the scan recurses for every file it skips.
    deduplicated_df = with_pushdown_barrier(
        union_df, "is_wanted", isnull("uri") | is_large
    ).where("is_wanted")
    return _with_uris(
        deduplicated_df, folder, col("content").cast("string").alias("body")
    )
