"""Readers for the input tables in a data folder, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from voltledger import schema
from voltledger.operators.ranking import top_per_group
from voltledger.sizing import repartition_small_input

# By default, a file stream ignores files more than a week older than the newest file it has seen.
FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data folder: a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored vehicle registrations, one row per ``id``."""
    return spark.read.schema(schema.REGISTRATIONS).parquet(
        table_path(data_dir, "registrations")
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records. Rows with the same ``seq`` are duplicates."""
    return spark.read.schema(schema.FEED_RECORDS).parquet(
        table_path(data_dir, "feed_records")
    )


def stream_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream raw feed records from a folder of Parquet files."""
    reader = spark.readStream.schema(schema.FEED_RECORDS).options(**FILE_AGE_OPTIONS)
    return reader.parquet(str(inbox), recursiveFileLookup=True)


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read downloaded JSON exports, one row per file.

    Small archives are repartitioned because they are still expensive to parse.
    """
    path = table_path(data_dir, "export_files")
    return repartition_small_input(spark.read.schema(schema.EXPORT_FILES).parquet(path))


def read_download_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read large JSON exports as downloaded, one row per chunk."""
    path = table_path(data_dir, "download_chunks")
    return spark.read.schema(schema.DOWNLOAD_CHUNKS).parquet(path)


def read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of loads awaiting approval, using the feed schema."""
    return spark.read.schema(schema.FEED_RECORDS).parquet(
        table_path(data_dir, "pending_records")
    )


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load schedule: one row per run, with its start time and flags."""
    return spark.read.schema(schema.LOAD_RUNS).parquet(
        table_path(data_dir, "load_runs")
    )


def deduplicate_records(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``seq`` with the given columns, deduplicating map-side first."""
    return top_per_group(feed.select("seq", *columns), ["seq"], ["seq"], 1).drop(
        "rank_no"
    )
