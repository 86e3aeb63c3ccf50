"""History merges across runs, the nightly refresh's counts, and load-time stamps."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_changes_replay import random_case
from workforce.operators import changes as X
from workforce.operators.columns import stamp_load_times
from workforce.plans import changes as P
from workforce.plans import reports
from workforce.schemas import SCHEMAS


def _frames(spark, seed):
    start, posted, log = random_case(seed, n_reqs=140)
    emp_schema = SCHEMAS["employees"]
    start_df = spark.createDataFrame([tuple(r[c] for c in emp_schema.names) for r in start], emp_schema)
    log_df = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["employee_changes"].names) for r in log],
                                   SCHEMAS["employee_changes"])
    rec_df = spark.createDataFrame([(i, e, 101, 30, 1, None) for i, e in enumerate(sorted(posted))],
                                   SCHEMAS["recruitment_info"])
    return start_df, rec_df, log_df


def test_history_of_two_runs_merges_into_history_of_one(spark):
    start, rec, log = _frames(spark, 21)
    whole = X.history_versions(X.apply_changes(start, rec, log, 1100))
    first = X.apply_changes(start, rec, log.where(F.col("change_id") <= 70), 1100)
    last_id = 1100 + first.inserted.count()
    second = X.apply_changes(first.employees, rec, log.where(F.col("change_id") > 70), last_id)
    merged = X.merge_history(X.history_versions(first), X.history_versions(second))
    assert merged.exceptAll(whole.select(merged.columns)).count() == 0
    assert whole.select(merged.columns).exceptAll(merged).count() == 0


def test_nightly_refresh_counts_its_outputs(spark, small_root):
    from workforce.session import new_output_root

    pointer = new_output_root(spark, "current")
    report = {r.table_name: r.row_count for r in
              P.nightly_hr_refresh(spark, small_root, publish_to=pointer).collect()}
    published = P.current_refresh(spark, pointer)
    assert spark.read.parquet(f"{published}/payroll_roster.parquet").count() == report["payroll_roster"]
    run = P.run_employee_changes(spark, small_root)
    assert report["employees"] == run.employees.count()
    assert report["employee_audit"] == run.audit.count()
    assert report["rejected_changes"] == run.rejected.select("change_id").distinct().count()
    assert report["quarantine"] == P.I.validate_tables(
        P.load_tables(spark, small_root, *P.BUSINESS_TABLES))[1].count()
    assert report["payroll_roster"] > 0 and report["salary_sheet"] > 0
    assert set(report) == {"quarantine", "employees", "salary_sheet", "rejected_changes",
                           "employee_audit", "payroll_roster"}


def test_stamp_load_times(spark, small_root):
    emp = reports._t(spark, small_root, "employees")
    as_of = dt.datetime(2024, 3, 1, 20, 30, tzinfo=dt.timezone.utc)
    rows = stamp_load_times(emp, as_of, "Asia/Dhaka").select("loaded_local", "loaded_utc").distinct().collect()
    assert [(r.loaded_local, r.loaded_utc) for r in rows] == [
        (dt.datetime(2024, 3, 2, 2, 30), dt.datetime(2024, 3, 1, 20, 30))]


def test_guarded_requests_feed_a_change_run(spark, small_root):
    from workforce.session import new_output_root

    out = new_output_root(spark, "guard-test")
    decided = P.guard_bulk_changes(spark, small_root, out_root=out)
    allowed = spark.read.parquet(f"{out}/allowed_requests.parquet")
    assert allowed.count() == decided.where(F.col("decision") == "allowed").count()
    run = P.run_employee_changes(spark, small_root, changes=allowed)
    assert P.read_last_id(spark, run.out_root) == run.last_id
    applied = {r.change_id for r in run.audit.collect()}
    assert applied <= {r.change_id for r in allowed.collect()}
