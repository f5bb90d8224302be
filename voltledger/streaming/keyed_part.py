"""A merge-on-read table for streaming upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltledger.operators.joins import lookup_join
from voltledger.operators.ranking import latest_per_key
from voltledger.sources.files import SharedPath
from voltledger.sources.snapshots import Snapshot
from voltledger.streaming.jobs import BATCH_ID

_MAX_DELTA_FOLDERS = 32


@dataclass(frozen=True)
class KeyedPart:
    """A snapshot part in which each key's current row is the one with the highest version.

    Rewriting a large table for every micro-batch would dominate the run time. Instead, an upsert
    appends a delta folder that is merged on read. The part is compacted only when the deltas are
    larger than the base or too numerous.
    """

    name: str
    keys: Sequence[str]
    version: Sequence[str] = (BATCH_ID,)

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``df``."""
        return latest_per_key(df, self.keys, self.version)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table as of the given snapshot."""
        df = snapshot.read(self.name)
        return df if len(snapshot.folders(self.name)) == 1 else self.current(df)

    def read_for(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Read the current rows matching ``keys``, which holds some or all of the key columns."""
        return self.current(
            lookup_join(snapshot.read(self.name), keys, keys.columns, "semi")
        )

    def upsert(self, snapshot: Snapshot, changes: DataFrame) -> Snapshot:
        """Upsert ``changes``, which must have at most one row per key, and return the draft."""
        draft = snapshot.write(append={self.name: changes})
        base_size, *delta_sizes = (
            SharedPath(draft.spark, path).size() for path in draft.folders(self.name)
        )
        if sum(delta_sizes) > base_size or len(delta_sizes) >= _MAX_DELTA_FOLDERS:
            return draft.write({self.name: self.read(draft)})
        return draft
