"""Streams end in the batch result, also when a batch fails halfway and the stream restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_changes_replay import random_case
from workforce.operators import changes as X
from workforce.schemas import SCHEMAS
from workforce.streaming import activity as A
from workforce.streaming import changes as C
from workforce.streaming.seen import SeenRequests

AS_OF = dt.datetime(2024, 12, 31, 23, 0)


def _frames(spark, seed):
    start, posted, log = random_case(seed, n_reqs=120)
    emp_schema = SCHEMAS["employees"]
    start_df = spark.createDataFrame([tuple(r[c] for c in emp_schema.names) for r in start], emp_schema)
    log_df = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["employee_changes"].names) for r in log],
                                   SCHEMAS["employee_changes"])
    rec_df = spark.createDataFrame([(i, e, 101, 30, 1, None) for i, e in enumerate(sorted(posted))],
                                   SCHEMAS["recruitment_info"])
    return start_df, rec_df, log_df


def _arrivals(log_df, folder, files=4):
    """Write the log as files in change_id order, one file after another (made-up arrivals)."""
    cuts = [0, 30, 60, 90, 10 ** 9]
    for lo, hi in zip(cuts, cuts[1:]):
        part = log_df.where((F.col("change_id") > lo) & (F.col("change_id") <= hi))
        part.coalesce(1).write.mode("append").parquet(folder)
    # a re-delivered copy of early requests arrives last
    log_df.where(F.col("change_id") <= 10).coalesce(1).write.mode("append").parquet(folder)


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("bucket_ids", [7, 1 << 20])
def test_change_stream_survives_a_crash(spark, bucket_ids):
    start_df, rec_df, log_df = _frames(spark, 11)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(log_df, f"{work}/in")
    batch = X.apply_changes(start_df, rec_df, log_df, 1100)

    original = C.ChangeStreamProcessor.__call__
    calls = {"n": 0}

    def flaky(self, df, batch_id):
        calls["n"] += 1
        if calls["n"] == 3:
            # fail after part of the batch's outputs exist, before its commit: had the replay
            # trusted this attempt's seen keys, it would skip the batch's requests
            self.ledger.begin(batch_id)
            self.ledger.write("seen", batch_id, df.select("change_id").distinct())
            raise Crash("executor lost")
        return original(self, df, batch_id)

    C.ChangeStreamProcessor.__call__ = flaky
    try:
        q = C.start_change_stream(spark, f"{work}/in", start_df, rec_df, 1100, f"{work}/out",
                                  f"{work}/chk", AS_OF, files_per_batch=1, bucket_ids=bucket_ids)
        with pytest.raises(Exception):
            q.awaitTermination()
    finally:
        C.ChangeStreamProcessor.__call__ = original
    q = C.start_change_stream(spark, f"{work}/in", start_df, rec_df, 1100, f"{work}/out",
                              f"{work}/chk", AS_OF, files_per_batch=1, bucket_ids=bucket_ids)
    q.awaitTermination()

    audit = C.audit_table(spark, f"{work}/out").drop("audit_timestamp")
    want = batch.audit
    assert audit.count() == want.count()
    assert audit.select(want.columns).exceptAll(want).count() == 0
    state = C.employees_table(spark, start_df, f"{work}/out")
    assert state.exceptAll(batch.employees).count() == 0 and batch.employees.exceptAll(state).count() == 0


def test_hourly_stream_equals_batch(spark):
    _, _, log_df = _frames(spark, 12)
    # shuffle some request times backwards so the lateness rule has work to do (made-up times)
    log_df = log_df.withColumn("change_ts", F.when(F.col("change_id") % 9 == 0,
                                                   F.col("change_ts") - F.expr("INTERVAL 8 HOURS"))
                               .otherwise(F.col("change_ts") + F.expr("INTERVAL 3 HOURS") * (F.col("change_id") % 4)))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(log_df, f"{work}/in")
    q = A.start_hourly_activity(spark, f"{work}/in", f"{work}/out", f"{work}/chk", 6 * 3600, files_per_batch=1)
    q.awaitTermination()
    got = A.hourly_activity_table(spark, f"{work}/out")
    want, late = A.hourly_activity(log_df, 6 * 3600)
    assert late.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_fails_on_a_file_with_other_columns(spark):
    _, _, log_df = _frames(spark, 13)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(log_df, f"{work}/in")
    q = A.start_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/chk")
    q.awaitTermination()
    assert A.request_table(spark, f"{work}/out").count() == log_df.select("change_id").distinct().count()
    # a made-up file that lacks the emp_nid column arrives next
    log_df.drop("emp_nid").limit(3).coalesce(1).write.mode("append").parquet(f"{work}/in")
    q = A.start_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/chk")
    with pytest.raises(Exception, match="declared change-request columns"):
        q.awaitTermination()


def test_a_batch_opens_as_few_files_late_in_a_stream_as_early(spark, monkeypatch):
    _, _, log_df = _frames(spark, 14)
    work, opened = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for k in range(8):
        log_df.where(F.col("change_id") % 8 == k).coalesce(1).write.mode("append").parquet(f"{work}/in")
    original = SeenRequests.only_new

    def counted(seen, requests):
        new = original(seen, requests)
        commits = seen.ledger._read(f"_commits/batch_id={seen.batch_id - 1}")
        opened.append(len(seen.known.inputFiles()) + (len(commits.inputFiles()) if commits else 0))
        return new

    monkeypatch.setattr(SeenRequests, "only_new", counted)
    A.start_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/chk", files_per_batch=1).awaitTermination()
    assert len(opened) == 8 and opened[0] == 0 and len(set(opened[1:])) == 1
    assert A.request_table(spark, f"{work}/out").count() == log_df.select("change_id").distinct().count()
