"""Atomic publishing of Parquet output.

Spark cannot overwrite a Parquet folder atomically, or while reading it. Every write therefore goes
to a new folder, and a small versioned manifest then lists the current folders. A job that fails
before committing its manifest leaves no changes visible to readers. One manifest may cover several
parts, such as a table and its ledger, which keeps them consistent.

Each location supports one writer at a time. Superseded folders are retained for active readers
until the application that wrote them deletes them. Those left by earlier applications are listed
but not deleted.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from os.path import commonprefix
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, zeroifnull
from pyspark.sql.types import StructType

from voltledger.session import run_concurrently
from voltledger.sources.files import ManagedFolder, SharedPath

MAX_FOLDERS = 48

_MANIFESTS = "_manifests"

# Folders written by this application, keyed by location.
_written_folders: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """One version of a location: its named parts, each a list of folders, and its properties."""

    spark: SparkSession
    location: str
    version: int = 0
    parts: Mapping[str, dict[str, Any]] = dataclasses.field(default_factory=dict)
    properties: Mapping[str, Any] = dataclasses.field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        """Return the latest published snapshot, or an empty one for a new location."""
        root = SharedPath(spark, location)
        manifest_dir = root / _MANIFESTS
        published = [name for name in manifest_dir.names() if name.endswith(".json")]
        manifest = (
            json.loads((manifest_dir / published[-1]).read_text()) if published else {}
        )
        return cls(spark, str(root), **manifest)

    def folders(self, part: str) -> list[str]:
        """Return a part's folders, oldest first, followed by any individual files."""
        if part not in self.parts:
            raise FileNotFoundError(
                f"no {part!r} has been published at {self.location}"
            )
        managed_paths = [f"{self.location}/{path}" for path in self._own_paths(part)]
        return [*self.parts[part].get("adopted", []), *managed_paths]

    def _own_paths(self, part: str) -> list[str]:
        return [*self.parts[part]["folders"], *self.parts[part].get("files", [])]

    def _used_folders(self) -> set[str]:
        paths = (path for part in self.parts for path in self._own_paths(part))
        return {"/".join(path.split("/")[:2]) for path in paths}

    def new_folder(self, part: str) -> str:
        """Allocate a folder for a part's next version and return it relative to the location."""
        folder = ManagedFolder(
            self.spark, f"{self.location}/{part}", f"v{self.version + 1:06d}"
        )
        _written_folders[self.location][f"{part}/{folder.name}"] = folder
        return f"{part}/{folder.name}"

    def _surplus(self, folders: list[str]) -> list[str]:
        """Return the smaller half of the folders for compaction once ``MAX_FOLDERS`` is reached."""
        if len(folders) < MAX_FOLDERS:
            return []
        root = SharedPath(self.spark, self.location)
        return sorted(folders, key=lambda folder: (root / folder).size())[
            : len(folders) // 2
        ]

    def read(self, part: str) -> DataFrame:
        """Read a part using the schema it was written with."""
        folders = self.folders(part)
        schema = StructType.fromJson(self.parts[part]["schema"])
        return self.spark.read.schema(schema).parquet(*folders)

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> Snapshot:
        """Write parts concurrently and return an unpublished draft that references them."""
        append = append or {}
        parts, writes = dict(self.parts), []
        for part, rows in {**(replace or {}), **append}.items():
            folder = self.new_folder(part)
            entry = parts.get(part, {}) if part in append else {}
            if to_compact := self._surplus(entry.get("folders", [])):
                paths = (f"{self.location}/{old}" for old in to_compact)
                rows = rows.union(self.spark.read.schema(rows.schema).parquet(*paths))
            folders = [
                *(old for old in entry.get("folders", []) if old not in to_compact),
                folder,
            ]
            parts[part] = {
                **entry,
                "folders": folders,
                "schema": rows.schema.jsonValue(),
            }
            writer = (
                rows.write.partitionBy(*partition_by) if partition_by else rows.write
            )
            writes.append(partial(writer.parquet, f"{self.location}/{folder}"))
        run_concurrently(self.spark, writes)
        return dataclasses.replace(self, parts=parts)

    def adopt(self, part: str, path: str, schema: StructType) -> Snapshot:
        """Return a draft that uses external Parquet files as a part. They are never modified."""
        external_paths = [str(SharedPath(self.spark, path))]
        entry = {"adopted": external_paths, "folders": [], "schema": schema.jsonValue()}
        return dataclasses.replace(self, parts={**self.parts, part: entry})

    def with_part(self, part: str, **updates: Any) -> Snapshot:
        """Return a draft with a part's metadata updated, such as its ``folders`` or ``files``."""
        return dataclasses.replace(
            self, parts={**self.parts, part: self.parts[part] | updates}
        )

    def with_properties(self, **properties: Any) -> Snapshot:
        """Return a draft with the given properties updated."""
        return dataclasses.replace(self, properties={**self.properties, **properties})

    def publish(self) -> Snapshot:
        """Commit this draft as the current snapshot. Fails if another writer committed first."""
        version = self.version + 1
        manifest_dir = SharedPath(self.spark, f"{self.location}/{_MANIFESTS}")
        pending = manifest_dir / f"{uuid.uuid4().hex}.pending"
        pending.create_text(
            json.dumps(
                {"version": version, "parts": self.parts, "properties": self.properties}
            )
        )
        pending.move_to(manifest_dir / f"{version:012d}.json")
        return dataclasses.replace(self, version=version)

    def free_superseded(self, *retained: Snapshot) -> Snapshot:
        """Delete folders that neither this snapshot nor any of ``retained`` references.

        Only folders that this application wrote at this location are deleted.
        """
        referenced = self._used_folders().union(
            *(other._used_folders() for other in retained)
        )
        managed_folders = _written_folders[self.location]
        for folder in managed_folders.keys() - referenced:
            managed_folders.pop(folder).remove()
        return self

    def superseded(self) -> list[str]:
        """List the folders of this snapshot's parts that are on disk but no longer referenced."""
        root = SharedPath(self.spark, self.location)
        referenced = self._used_folders()
        on_disk = (
            f"{part}/{name}" for part in self.parts for name in (root / part).names()
        )
        return [
            f"{self.location}/{folder}"
            for folder in on_disk
            if folder not in referenced
        ]


def written_in_version() -> Column:
    """Return the snapshot version that wrote a row's file, or 0 for an adopted external file."""
    version = regexp_extract("_metadata.file_path", r"/v(\d+)-[0-9a-f]+/[^/]+$", 1)
    return zeroifnull(version.try_cast("long"))


def paths_to_glob(paths: Sequence[str]) -> str:
    """Combine paths under one location into a glob, since a catalog table takes only one path."""
    if len(paths) == 1:
        return paths[0]
    parent = commonprefix(paths).rpartition("/")[0]
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in paths)}}}"


def publish_table(rows: DataFrame, location: str, part: str) -> DataFrame:
    """Overwrite one part at a location and read the published rows back."""
    return (
        Snapshot.latest(rows.sparkSession, location)
        .write({part: rows})
        .publish()
        .read(part)
    )
