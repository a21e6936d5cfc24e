"""Incremental tables that support appends without a full rewrite on every load."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymeans.sources.snapshots import SnapshotStore

MAX_PARTS = 12


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class IncrementalTable:
    """A table in a :class:`SnapshotStore`, optionally aggregated by key using ``combine``.

    Each load is appended as a separate part. Once there are ``MAX_PARTS``, they are compacted, except
    for leading parts larger than all later parts combined. This keeps small loads into large tables cheap.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] = _identity

    def _parts(self, store: SnapshotStore) -> list[str]:
        return [
            f"{self.name}-{part_no}"
            for part_no in range(len(store.names(f"{self.name}-")))
        ]

    def read(self, store: SnapshotStore) -> DataFrame:
        """Read and combine the rows from all loads."""
        parts = self._parts(store)
        rows = store.read(self.schema, parts)
        return self.combine(rows) if len(parts) > 1 else rows

    def add(
        self, store: SnapshotStore, new_rows: DataFrame
    ) -> dict[str, DataFrame | None]:
        """Return the parts to commit in order to append ``new_rows``, compacting if needed."""
        parts = self._parts(store)
        if len(parts) < MAX_PARTS:
            return {f"{self.name}-{len(parts)}": self.combine(new_rows)}
        sizes = [store.size_in_bytes(part) for part in parts]
        compact_from = 0
        while compact_from < len(parts) - 1 and sizes[compact_from] > sum(
            sizes[compact_from + 1 :]
        ):
            compact_from += 1
        compacted = self.combine(
            store.read(self.schema, parts[compact_from:]).unionByName(new_rows)
        )
        return {
            **dict.fromkeys(parts[compact_from:]),
            f"{self.name}-{compact_from}": compacted,
        }
