"""Parquet tables with atomic updates.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the table.
Each update therefore writes to a new directory first, then commits a journal entry marking it as
current. An interrupted update always leaves the previous snapshot readable.
"""

import posixpath
from collections import deque
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymeans.errors import require_at_least
from tallymeans.sources import filesystem
from tallymeans.sources.journal import Journal
from tallymeans.sources.tables import create_local_df


class SnapshotStore:
    """A store of named datasets (``parts``) and metadata (``notes``), committed atomically.

    A commit rewrites only the specified parts. The metadata records what has been loaded, so that
    a restarted job can resume.

    The latest ``kept_states`` snapshots are retained. An instance expires only the snapshots that
    it wrote itself; :meth:`unused_folders` lists directories left by earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str, kept_states: int = 4):
        require_at_least(1, kept_states=kept_states)
        self._spark = spark
        self._folder = folder
        self._kept_states = kept_states
        self._journal = Journal(spark, f"{folder}/journal")
        self._own_folders: dict[str, filesystem.ManagedFolder] = {}
        self._own_states: deque[tuple[filesystem.ManagedFile, set[str]]] = deque()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot, which another process may have committed."""
        snapshot = self._journal.last() or {"parts": {}, "notes": {}}
        self.parts: dict[str, str] = snapshot["parts"]
        self.notes: dict = snapshot["notes"]

    def read(self, schema: str, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named parts, or all parts by default. Missing parts are treated as empty."""
        selected_parts = (
            self.parts
            if names is None
            else [name for name in names if name in self.parts]
        )
        if not selected_parts:
            return create_local_df(self._spark, schema, [])
        paths = [self._data(self.parts[name]) for name in selected_parts]
        return self._spark.read.schema(schema).parquet(*paths)

    def names(self, prefix: str) -> list[str]:
        """Return the part names that start with ``prefix``."""
        return [name for name in self.parts if name.startswith(prefix)]

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of a part's files."""
        return filesystem.size_in_bytes(self._spark, self._data(self.parts[name]))

    def commit(self, parts: Mapping[str, DataFrame | None], **notes) -> None:
        """Add or replace the given parts and metadata. A part set to ``None`` is removed."""
        folders = dict(self.parts)
        notes = {**self.notes, **notes}
        for name, df in parts.items():
            if df is None:
                del folders[name]
            else:
                folders[name] = self._write(df)
        if self._journal.is_overtaken():
            raise FileExistsError(f"another writer has updated {self._folder}")
        entry = self._journal.append({"parts": folders, "notes": notes})
        self.parts, self.notes = folders, notes
        self._own_states.append((entry, set(folders.values())))
        self._expire()

    def unused_folders(self) -> list[str]:
        """List directories from old snapshots and aborted commits for a retention job to delete."""
        self.refresh()
        names = filesystem.list_names(self._spark, self._data(""))
        return [self._data(name) for name in names if name not in self.parts.values()]

    def _data(self, folder: str) -> str:
        return f"{self._folder}/data/{folder}"

    def _write(self, df: DataFrame) -> str:
        folder = filesystem.ManagedFolder(self._spark, self._data(""), "part")
        name = posixpath.basename(folder.path)
        self._own_folders[name] = folder
        df.write.parquet(folder.path, mode="append")
        return name

    def _expire(self) -> None:
        while len(self._own_states) > self._kept_states:
            self._own_states.popleft()[0].remove()
        referenced_folders = set().union(*(folders for _, folders in self._own_states))
        for name in self._own_folders.keys() - referenced_folders:
            self._own_folders.pop(name).remove()
