"""Streaming application of change requests: audit trail and current staff table.

Each micro-batch holds requests in arrival (change_id) order. The batch drops change_ids seen in
earlier batches and applies the rest to the staff table, which is kept in buckets of neighbouring ids:
only the buckets whose staff the requests name are read and written. Where all buckets lie after a
batch stands in its commit, so the next batch reads that one commit, however long the stream has run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import changes as X
from workforce.operators.staff_buckets import StaffTables, apply_to_buckets, lay_out_staff
from workforce.schemas import AUDIT_SCHEMA, EMPLOYEE_COLUMNS, SCHEMAS
from workforce.sources.buckets import BUCKET_IDS
from workforce.streaming.ledger import BatchLedger
from workforce.streaming.seen import SeenRequests


class ChangeStreamProcessor:
    """foreachBatch function applying requests batch by batch with idempotent outputs."""

    def __init__(self, spark: SparkSession, start: DataFrame, postings: DataFrame, last_id: int,
                 work: str, as_of: dt.datetime, view: bool = False, bucket_ids: int = BUCKET_IDS):
        self.ledger = BatchLedger(spark, work)
        self.start, self.postings, self.first_last_id = start, postings, last_id
        self.as_of, self.view, self.bucket_ids = as_of, view, bucket_ids

    def staff_before(self, batch_id: int, last_commit: dict | None) -> StaffTables:
        """The staff tables as the batch before left them; the first batch lays them out."""
        if last_commit:
            return StaffTables.from_json(last_commit["staff"])
        return lay_out_staff(self.start, self.postings, None, self.first_last_id, self.ledger.path("start", batch_id), self.bucket_ids)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        led = self.ledger
        led.begin(batch_id)
        done = led.last_commit(batch_id)
        seen = SeenRequests(led, batch_id, done)
        reqs = seen.only_new(batch)
        staff, result = apply_to_buckets(self.staff_before(batch_id, done), reqs, led.path("staff", batch_id), self.view)
        led.write("audit", batch_id, X.stamp_audit(result.audit, self.as_of))
        led.write("deletes", batch_id, result.deaths.select("employee_id"))
        led.write("rejected", batch_id, result.rejected)
        led.commit(batch_id, "staff string, seen string", (staff.to_json(), seen.add(reqs.select("change_id").distinct())))


def start_change_stream(spark: SparkSession, source_dir: str, start: DataFrame, postings: DataFrame,
                        last_id: int, work: str, checkpoint: str, as_of: dt.datetime,
                        view: bool = False, files_per_batch: int | None = None,
                        available_now: bool = True, bucket_ids: int = BUCKET_IDS):
    """Start the stream over ``source_dir``; returns the StreamingQuery."""
    reader = spark.readStream.schema(SCHEMAS["employee_changes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(
        ChangeStreamProcessor(spark, start, postings, last_id, work, as_of, view, bucket_ids))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def audit_table(spark: SparkSession, work: str) -> DataFrame:
    out = BatchLedger(spark, work).committed("audit")
    return out.drop("batch_id") if out is not None else spark.createDataFrame([], AUDIT_SCHEMA)


def employees_table(spark: SparkSession, start: DataFrame, work: str) -> DataFrame:
    """The staff table after all committed batches; the starting rows if there is none."""
    done = BatchLedger(spark, work).last_commit()
    return StaffTables.from_json(done["staff"]).employees.read(spark) if done else start.select(*EMPLOYEE_COLUMNS)


def salary_table(sal: DataFrame, work: str) -> DataFrame:
    """Pay rows without those of staff the stream deleted."""
    gone = BatchLedger(sal.sparkSession, work).committed("deletes")
    return sal if gone is None else sal.join(gone.select("employee_id"), "employee_id", "left_anti")
