"""Per-batch outputs of a foreachBatch stream, made idempotent by batch id.

Nothing is overwritten or deleted. Every attempt at a batch writes its outputs to fresh folders
``<work>/<name>/batch_id=N/attempt=<id>`` and then a commit row naming that attempt. Readers take,
for each batch, one committed attempt (the latest); a replayed batch starts from the same committed
state as the first attempt, so any committed attempt of a batch holds the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLedger:
    """Outputs under ``<work>/<name>/batch_id=N/attempt=A`` plus commits under ``<work>/_commits``."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self._attempts: dict[int, str] = {}

    def begin(self, batch_id: int) -> str:
        """Start a new attempt at a batch; its outputs go to folders of their own."""
        attempt = "a" + uuid.uuid4().hex[:16]
        self._attempts[batch_id] = attempt
        return attempt

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.work}/{name}/batch_id={batch_id}/attempt={self._attempts[batch_id]}"

    def _read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(f"{self.work}/{name}")
        except AnalysisException:
            return None

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(self.path(name, batch_id))

    def commit(self, batch_id: int, schema: str, values: tuple) -> None:
        """Record a finished attempt with a few values (e.g. the last id used), after its outputs."""
        self.spark.createDataFrame([values], schema).write.parquet(self.path("_commits", batch_id))

    def _commits(self, before: int | None) -> DataFrame | None:
        """One commit row per committed batch (its latest committed attempt)."""
        commits = self._read("_commits")
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        latest = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return commits.join(latest, ["batch_id", "attempt"], "left_semi")

    def last_commit(self, before: int | None = None) -> dict | None:
        """The newest commit, or the newest of the batches before ``before``.

        Batches are numbered without gaps, so for a given batch only the one before it is read.
        """
        if before == 0:
            return None
        commits = self._read("_commits" if before is None else f"_commits/batch_id={before - 1}")
        if commits is None:
            return None
        order = [F.col(c).desc() for c in ("batch_id", "attempt") if c in commits.columns]
        row = commits.orderBy(*order).limit(1).collect()
        return row[0].asDict() if row else None

    def committed(self, name: str, before: int | None = None) -> DataFrame | None:
        """Union of an output over committed attempts of batches (before ``before`` if given)."""
        data, commits = self._read(name), self._commits(before)
        if data is None or commits is None:
            return None
        if before is not None:
            data = data.where(F.col("batch_id") < before)
        return data.join(commits.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi").drop("attempt")
