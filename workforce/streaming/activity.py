"""Streaming hourly request counts with a lateness rule, and the clean request feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.dates import ntz_literal
from workforce.operators.ordinals import prefix_max
from workforce.schemas import SCHEMAS
from workforce.sources import unique_by_key
from workforce.sources.tables import materialize
from workforce.streaming.ledger import BatchLedger
from workforce.streaming.seen import SeenRequests


def mark_late(reqs: DataFrame, lateness_seconds: int, prior_max: dt.datetime | None) -> DataFrame:
    """Flag requests whose time is before M - lateness, M the latest time among earlier change_ids.

    ``prior_max`` carries M over from earlier batches; within the batch the running maximum comes
    from the bucketed prefix maximum, so a large batch is not funnelled through one task.
    """
    with_m = prefix_max(reqs, ["change_id"], "change_ts", "_m_before")
    m = F.col("_m_before")
    if prior_max is not None:
        m = F.greatest(m, ntz_literal(prior_max))
    limit = m - F.make_dt_interval(secs=F.lit(lateness_seconds).cast("decimal(18,6)"))
    return with_m.withColumn("_late", F.coalesce(F.col("change_ts") < limit, F.lit(False))).drop("_m_before")


def hour_start(ts) -> "F.Column":
    """Start of the wall-clock hour of a zone-less time, built from its fields (no zone involved)."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def hourly_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(hour_start(F.col("change_ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests")))


def hourly_activity(changes: DataFrame, lateness_seconds: int = 6 * 3600) -> tuple[DataFrame, DataFrame]:
    """Batch form over a whole log: (hourly counts of on-time requests, late requests)."""
    marked = mark_late(unique_by_key(changes, "change_id"), lateness_seconds, None)
    return hourly_counts(marked.where(~F.col("_late"))), marked.where(F.col("_late")).drop("_late")


class HourlyActivityProcessor:
    def __init__(self, spark: SparkSession, work: str, lateness_seconds: int):
        self.ledger = BatchLedger(spark, work)
        self.lateness = lateness_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        led = self.ledger
        led.begin(batch_id)
        prev = led.last_commit(batch_id)
        seen = SeenRequests(led, batch_id, prev)
        reqs = materialize(unique_by_key(seen.only_new(batch), "change_id"), "new-requests")
        prior = prev["max_ts"] if prev else None
        marked = mark_late(reqs.select("change_id", "change_ts"), self.lateness, prior)
        late = marked.where(F.col("_late")).select("change_id")
        led.write("late", batch_id, reqs.join(late, "change_id", "left_semi").select(*reqs.columns))
        led.write("counts", batch_id, hourly_counts(marked.where(~F.col("_late"))))
        top = reqs.agg(F.max("change_ts")).first()[0]
        newest = max([t for t in (prior, top) if t is not None], default=None)
        led.commit(batch_id, "max_ts timestamp_ntz, seen string", (newest, seen.add(reqs)))


def start_hourly_activity(spark: SparkSession, source_dir: str, work: str, checkpoint: str,
                          lateness_seconds: int = 6 * 3600, files_per_batch: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["employee_changes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source_dir).writeStream
            .foreachBatch(HourlyActivityProcessor(spark, work, lateness_seconds))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_activity_table(spark: SparkSession, work: str) -> DataFrame:
    counts = BatchLedger(spark, work).committed("counts")
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, requests long")
    return counts.groupBy("window_start").agg(F.sum("requests").cast("long").alias("requests"))


class SchemaMismatch(ValueError):
    """A change-request file does not have the declared columns and types."""


def check_files(spark: SparkSession, batch: DataFrame) -> None:
    """Fail unless every file of the batch has exactly the declared columns and types.

    Reading with the declared schema would quietly give NULLs for a missing column; this reads each
    file's own footer schema (one small read per file of the batch) and compares.
    """
    want = {f.name: f.dataType for f in SCHEMAS["employee_changes"].fields}
    files = [r[0] for r in batch.select(F.input_file_name()).distinct().collect() if r[0]]
    for path in files:
        have = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        if have != want:
            raise SchemaMismatch(f"{path} does not have the declared change-request columns")


class IngestProcessor:
    """Append each batch's new change_ids (first copy only) to the clean request table."""

    def __init__(self, spark: SparkSession, work: str):
        self.ledger = BatchLedger(spark, work)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        led = self.ledger
        led.begin(batch_id)
        check_files(led.spark, batch)
        seen = SeenRequests(led, batch_id, led.last_commit(batch_id))
        led.write("requests", batch_id, unique_by_key(seen.only_new(batch), "change_id"))
        rows = led.spark.read.schema(batch.schema).parquet(led.path("requests", batch_id))
        led.commit(batch_id, "seen string", (seen.add(rows),))


def start_ingest(spark: SparkSession, source_dir: str, work: str, checkpoint: str,
                 files_per_batch: int | None = None):
    """Stream files of change requests under the declared schema into a request table.

    Files are read with the declared thirteen-column schema; a file whose columns cannot be read
    as those types fails the stream.
    """
    reader = spark.readStream.schema(SCHEMAS["employee_changes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source_dir).writeStream.foreachBatch(IngestProcessor(spark, work))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def request_table(spark: SparkSession, work: str) -> DataFrame:
    rows = BatchLedger(spark, work).committed("requests")
    if rows is None:
        return spark.createDataFrame([], SCHEMAS["employee_changes"])
    return rows.drop("batch_id").select(*SCHEMAS["employee_changes"].names)
