"""The engine mapping as a versioned table, so that a failed write keeps the previous mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vinrich.defaults import MAPPING_COLUMNS
from vinrich.sources.versioned import VersionedTable


class MappingStore(VersionedTable):
    def write(self, mapping: DataFrame, version: int | None = None) -> DataFrame:
        """Store the five mapping columns as a new version (or as ``version``)."""
        return super().write(mapping.select(*MAPPING_COLUMNS), version)
