"""Streaming upsert into a vehicle table from JSON exports that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from voltledger.functions.vehicles import has_key
from voltledger.plans.loading.cleaning import clean_records
from voltledger.plans.loading.staging import StagedLoads, stage_exports
from voltledger.schema import KEY
from voltledger.session import session_defaults
from voltledger.sources.exports import export_records
from voltledger.sources.landing import SMALL_FILE_SETTINGS, read_empty_exports
from voltledger.sources.large_exports import large_export_records
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot
from voltledger.streaming.jobs import StreamJob
from voltledger.streaming.keyed_part import KeyedPart

_REJECTED = "rejected_files"
_EMPTY = "empty_files"

# Each task reads hundreds of small files, so the driver can skip fetching their block locations.
_SETTINGS = {**SMALL_FILE_SETTINGS, "spark.sql.sources.ignoreDataLocality": "true"}

# Keyless records are identified by their origin. A late file has a lower id, so it cannot overwrite
# newer rows.
_ORIGIN_COLUMNS = ("file_id", "record_no")
_VEHICLES = KeyedPart("vehicles", keys=(KEY, "keyless_origin"), version=_ORIGIN_COLUMNS)


def _is_body_missing() -> Column:
    """Identify large files, which arrive without a body and are therefore flagged as empty.

    This is unambiguous because the file stream never delivers zero-byte files.
    """
    return col("reason") == "empty"


def _upsert_staged(snapshot: Snapshot, staged: StagedLoads) -> Snapshot:
    rejected = staged.rejected().where(~_is_body_missing()).select("load_id", "reason")
    records = (
        staged.accepted_records()
        .withColumnRenamed("load_id", "file_id")
        .withColumn("keyless_origin", when(~has_key(), struct(*_ORIGIN_COLUMNS)))
    )
    draft = snapshot.write(append={_REJECTED: rejected.toDF("file_id", "reason")})
    return _VEHICLES.upsert(draft, clean_records(_VEHICLES.current(records)))


def _upsert_batch(snapshot: Snapshot, files: DataFrame) -> Snapshot:
    staged = stage_exports(export_records(files))
    draft = _upsert_staged(snapshot, staged)
    if staged.loads.where(_is_body_missing()).isEmpty():
        return draft
    large_files = materialize(files.where(col("body").isNull()).drop("body"))
    return _upsert_staged(draft, stage_exports(large_export_records(large_files)))


def upsert_exports(files: DataFrame, location: str) -> StreamJob:
    """Validate each incoming file as a whole and upsert the records from valid files."""
    return StreamJob(files, location, _upsert_batch, _SETTINGS)


def record_empty_files(spark: SparkSession, inbox: str, location: str) -> None:
    """Record the zero-byte files in the inbox, which Spark's file stream silently skips."""
    empty_files = read_empty_exports(spark, inbox).select(
        "file_id", lit("empty").alias("reason")
    )
    with session_defaults(spark, SMALL_FILE_SETTINGS):
        snapshot = Snapshot.latest(spark, f"{location}/{_EMPTY}")
        new_files = (
            empty_files.subtract(snapshot.read(_EMPTY))
            if snapshot.parts
            else empty_files
        )
        if not new_files.isEmpty():
            snapshot.write(append={_EMPTY: new_files}).publish().free_superseded(
                snapshot
            )


def current_vehicles(spark: SparkSession, location: str) -> DataFrame:
    """Return the vehicle table, with each row's source file and record number."""
    return _VEHICLES.read(Snapshot.latest(spark, location)).drop("keyless_origin")


def rejected_files(spark: SparkSession, location: str) -> DataFrame:
    """Return all files rejected so far, with the rejection reason."""
    rejected = Snapshot.latest(spark, location).read(_REJECTED)
    empty_file_log = Snapshot.latest(spark, f"{location}/{_EMPTY}")
    return (
        rejected.union(empty_file_log.read(_EMPTY))
        if empty_file_log.parts
        else rejected
    )
