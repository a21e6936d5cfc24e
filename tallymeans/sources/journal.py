"""Persist small amounts of state across restarts as sequentially numbered JSON files."""

import json

from pyspark.sql import DataFrame, SparkSession

from tallymeans.sources import filesystem
from tallymeans.sources.tables import create_local_df


class Journal:
    """An append-only log whose entries are written atomically.

    Supports one writer at a time: if another writer has appended, the stale writer's next append fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._catch_up()

    def _read(self, name: str) -> dict:
        return json.loads(filesystem.read_text(self._spark, f"{self._folder}/{name}"))

    def _list(self) -> tuple[list[str], int]:
        """Return the entry file names and the next sequence number."""
        names = filesystem.list_names(self._spark, self._folder)
        return names, int(names[-1].removesuffix(".json")) + 1 if names else 0

    def _catch_up(self) -> list[str]:
        names, self._next = self._list()
        return names

    def is_overtaken(self) -> bool:
        """Return whether another writer has appended an entry that this instance has not seen."""
        return self._list()[1] > self._next

    def last(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        names = self._catch_up()
        return self._read(names[-1]) if names else None

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return list(map(self._read, self._catch_up()))

    def table(self, schema: str) -> DataFrame:
        """Return all entries as a DataFrame, reading the files on the executors."""
        if not filesystem.exists(self._spark, self._folder):
            return create_local_df(self._spark, schema, [])
        return self._spark.read.schema(schema).json(self._folder, mode="FAILFAST")

    def append(self, entry: dict) -> filesystem.ManagedFile:
        """Append an entry after the latest one that this instance has seen."""
        path = f"{self._folder}/{self._next:010d}.json"
        file = filesystem.ManagedFile(self._spark, path, json.dumps(entry))
        self._next += 1
        return file
