"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from voltledger.session import session_defaults
from voltledger.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()

# Upstream shuffle files are never read again once the result has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltledger-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return the path for a job's persistent output: ``out_dir``, or a new shared folder."""
    return str(out_dir or f"{shared_root(spark)}/voltledger-job-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote inside the block.

    Without a scope, scratch data accumulates until the application ends, which streaming jobs and
    long schedules cannot afford.
    """
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _write(
    rows: DataFrame, owner: list[TemporaryFolder], **options: int | str
) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_root(spark), "voltledger-scratch")
    owner.append(folder)
    with session_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(f"{folder}/rows")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _folders[materialized] = folder
    return materialized


def materialize(rows: DataFrame, **options: int | str) -> DataFrame:
    """Write the rows to shared scratch storage, with any writer ``options``, and read them back.

    Unlike a cache, the result survives executor loss, truncates the lineage, supports column
    pruning and gives the planner accurate size statistics.
    """
    return _write(rows, _scope.get([]), **options)


def release(*tables: DataFrame) -> None:
    """Delete the files backing results of ``materialize`` or ``materialize_with_cleanup``.

    The DataFrames cannot be read afterwards.
    """
    for table in tables:
        _folders.pop(table).remove()


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate results it materialized."""
    outer_scope = _scope.get([])
    with scratch_scope():
        return _write(build(), outer_scope)
