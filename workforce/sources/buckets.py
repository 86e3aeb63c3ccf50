"""Tables kept in buckets of neighbouring ids, so that a change reads and rewrites only what it touches.

The rows of one bucket lie in a folder of their own. Replacing buckets writes new folders and leaves the
old ones; a ``BucketedTable`` names the folder that holds each bucket now, so one made before a change
still shows the rows as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_IDS = 1 << 20
_BUCKET = "id_bucket"


@dataclass(frozen=True)
class BucketedTable:
    schema: StructType
    key: str                     # a whole-number column
    ids: int                     # how many ids share a bucket
    folders: dict[int, str]      # bucket -> folder of its rows

    def bucket_of(self, column: str | Column) -> Column:
        """The bucket of an id; NULL ids have a bucket too."""
        return F.coalesce(F.floor((F.col(column) if isinstance(column, str) else column) / self.ids), F.lit(-1))

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of the given buckets; no other files are listed or opened."""
        folders = [self.folders[b] for b in sorted(self.folders if buckets is None else set(buckets) & set(self.folders))]
        if folders:
            return spark.read.schema(self.schema).parquet(*folders)
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])

    def buckets_named(self, ids: DataFrame) -> list[int]:
        """The stored buckets of the ids in the first column: at most as many as the table has."""
        named = ids.select(self.bucket_of(ids.columns[0]).alias(_BUCKET)).distinct()
        return [r[0] for r in named.where(F.col(_BUCKET).isin(list(self.folders))).collect()]

    def replace(self, rows: DataFrame, buckets: Iterable[int], path: str) -> BucketedTable:
        """The table with ``rows`` in place of everything in ``buckets``, written to the new folder ``path``.

        All rows must belong to these buckets or to ones that the table does not have yet.
        """
        split = rows.select(*self.schema.names, self.bucket_of(self.key).alias(_BUCKET))
        # Adaptive execution splits a bucket of very many rows into several files and tasks.
        split.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        files = rows.sparkSession.read.schema(self.schema).parquet(path).inputFiles()
        written = {int(b) for f in files for b in re.findall(rf"/{_BUCKET}=(-?\d+)/", f)}
        kept = {b: folder for b, folder in self.folders.items() if b not in set(buckets)}
        if clash := written & set(kept):
            raise ValueError(f"rows of buckets that are not replaced: {sorted(clash)[:5]}")
        return replace(self, folders=kept | {b: f"{path}/{_BUCKET}={b}" for b in written})


def write_buckets(rows: DataFrame, key: str, path: str, ids: int = BUCKET_IDS) -> BucketedTable:
    """Write all rows to the new folder ``path`` in buckets of ``ids`` neighbouring values of ``key``."""
    return BucketedTable(rows.schema, key, ids, {}).replace(rows, (), path)
