"""Tables with a key, kept in buckets, so that a merge reads and rewrites only the buckets it touches.

A version of the table is a short list that names a folder for every bucket. A merge writes the touched
buckets to new folders and then a new list; until that is complete, readers see the version before. A failed
merge therefore changes nothing, and writing a version number again starts from the one before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bloomcast.sources.sinks import path_exists
from bloomcast.streaming import snapshots

_LIST = "bucket int, folder string"


@dataclass
class KeyedTable:
    """A table at ``path`` with one row per ``keys``; ``n_buckets`` must stay the same for all its versions."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    n_buckets: int = 64

    @property
    def _lists(self) -> str:
        return os.path.join(self.path, "versions")

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.n_buckets))

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete version (below ``before`` when given), or None."""
        return snapshots.latest(self.spark, self._lists, before)

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Where each bucket of the newest version lies; at most ``n_buckets`` entries."""
        return {r["bucket"]: r["folder"] for r in snapshots.read_latest(self.spark, self._lists, _LIST, before).collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows of the newest version; none before the first merge."""
        return self._read(list(self.folders().values()))

    def read_rows(self, wanted: DataFrame) -> DataFrame:
        """The stored rows whose keys are in ``wanted``; reads only the buckets that can hold them."""
        wanted = wanted.select(*self.keys).distinct()
        touched = self._buckets_of(wanted)
        return self._read([folder for bucket, folder in self.folders().items() if bucket in touched]).join(wanted, self.keys, "left_semi")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def merge(self, changes: DataFrame, fold: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None,
              start: DataFrame | None = None) -> int:
        """Write a new version in which ``fold(stored rows, changes)`` replaces the buckets that hold keys of ``changes``.

        ``start`` gives the rows of the first version; without it the table begins empty. Returns the version's number.
        """
        first = self.latest(version) is None
        version = (self.latest() or 0) + 1 if version is None else version
        kept = {} if first else self.folders(version)
        if first and start is not None:
            stored = start
        else:
            touched = self._buckets_of(changes)
            stored = self._read([folder for bucket, folder in kept.items() if bucket in touched])
            kept = {bucket: folder for bucket, folder in kept.items() if bucket not in touched}
        target = os.path.join(self.path, "data", uuid.uuid4().hex)
        merged = fold(stored, changes).select(*self.schema.fieldNames()).withColumn("_bucket", self._bucket())
        merged.repartition("_bucket").write.partitionBy("_bucket").parquet(target)
        written = {b: os.path.join(target, f"_bucket={b}") for b in set(range(self.n_buckets)) - set(kept)}
        entries = [*kept.items(), *((b, folder) for b, folder in written.items() if path_exists(self.spark, folder))]
        snapshots.write_version(self.spark.createDataFrame(entries, _LIST).coalesce(1), self._lists, version)
        return version


def replace_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A fold in which changed rows take the place of stored ones with their key."""
    return lambda stored, changes: stored.join(changes.select(*keys), keys, "left_anti").unionByName(changes)
