"""Small-file compaction for snapshot parts that have accumulated many appends."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, zeroifnull

from voltledger.sources.snapshots import Snapshot

TARGET_FILE_BYTES = 2**27

# Skip folders whose average file size is at least this fraction of the target.
_MIN_FILL_RATIO = 0.25


def _list_data_files(snapshot: Snapshot, paths: Sequence[str]) -> DataFrame:
    options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}
    return snapshot.spark.read.load(list(paths), "binaryFile", **options).select(
        "path", "length"
    )


def disk_usage(snapshot: Snapshot, part: str) -> Row:
    """Return a part's live ``data_files`` and ``data_bytes``, and its ``stale_files`` count."""
    live_df = _list_data_files(snapshot, snapshot.folders(part))
    stale_df = _list_data_files(snapshot, [f"{snapshot.location}/{part}"]).join(
        live_df, "path", "anti"
    )
    file_count, total_bytes = live_df.agg(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    return Row(
        data_files=file_count, data_bytes=total_bytes, stale_files=stale_df.count()
    )


def _compact_part(snapshot: Snapshot, part: str, target_bytes: int) -> Snapshot | None:
    """Return a draft with the small-file folders compacted into one, or None if not needed."""
    managed_folders = snapshot.parts[part]["folders"]
    if not managed_folders:
        return None
    folder = regexp_extract("path", "([^/]+/[^/]+)/[^/]+$", 1).alias("folder")
    candidates = (
        _list_data_files(
            snapshot, [f"{snapshot.location}/{name}" for name in managed_folders]
        )
        .groupBy(folder)
        .agg(count("*").alias("files"), F.sum("length").alias("size"))
        .where(col("folder").isin(managed_folders))
        .where(col("size") < col("files") * _MIN_FILL_RATIO * target_bytes)
        .collect()
    )
    folders_to_compact = {row.folder for row in candidates}
    total_bytes = sum(row.size for row in candidates)
    if sum(row.files for row in candidates) <= 1 + total_bytes / (
        _MIN_FILL_RATIO * target_bytes
    ):
        return None
    df = snapshot.with_part(
        part, adopted=[], files=[], folders=sorted(folders_to_compact)
    ).read(part)
    draft = snapshot.with_part(
        part,
        folders=[name for name in managed_folders if name not in folders_to_compact],
    )
    return draft.write(
        append={part: df.repartition(math.ceil(total_bytes / target_bytes))}
    )


def compact(
    snapshot: Snapshot, part: str, target_bytes: int = TARGET_FILE_BYTES
) -> Snapshot:
    """Compact a part into files of about ``target_bytes``, publish it and free superseded data.

    Large-file folders, buckets and partitioned folders are skipped, so a rerun writes nothing.
    """
    draft = snapshot
    while compacted := _compact_part(draft, part, target_bytes):
        draft = compacted
    return (snapshot if draft is snapshot else draft.publish()).free_superseded()
