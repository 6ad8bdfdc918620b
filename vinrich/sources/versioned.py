"""A folder of table versions: every write adds a version, and none is rewritten.

Readers take the newest version whose write committed, so a failed or partial write leaves the
previous one in force, and a job may read the current version while it writes the next.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from vinrich.sources import fs

_VERSION = re.compile(r"^version=(\d+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, the oldest first."""
        found = []
        for name in fs.list_children(self.spark, self.root):
            m = _VERSION.match(name)
            if m and fs.is_complete_dataset(self.spark, self._path(int(m.group(1)))):
                found.append(int(m.group(1)))
        return sorted(found)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def current_path(self, max_version: int | None = None) -> str | None:
        v = [x for x in self.versions() if max_version is None or x <= max_version]
        return self._path(v[-1]) if v else None

    def current(self, max_version: int | None = None) -> DataFrame | None:
        """The newest committed version (up to ``max_version``), or None when none is stored."""
        path = self.current_path(max_version)
        return self.spark.read.parquet(path) if path else None

    def write(self, table: DataFrame, version: int | None = None) -> DataFrame:
        """Store ``table`` as a new version (or as ``version``, for idempotent replays)."""
        v = version if version is not None else (self.versions() or [0])[-1] + 1
        path = self._path(v)
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
