"""Stream jobs run to completion over the files present (``availableNow``).

Each takes the folder the requests arrive in, the root of the HR tables for the starting state,
and a work folder for outputs and the stream checkpoint. Running a job again with the same work
folder resumes from its checkpoint: processed files are skipped and a half-finished batch is
redone from the same committed state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import integrity as I
from workforce.plans.changes import default_as_of, largest_employee_id
from workforce.schemas import BUSINESS_TABLES
from workforce.session import new_output_root
from workforce.sources import load_tables, read_table, unique_by_key, write_table
from workforce.streaming import activity as A
from workforce.streaming import changes as C


def _start_staff(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    accepted, _ = I.validate_tables(load_tables(spark, root, *BUSINESS_TABLES), only=["employees"], materialize=materialize)
    return accepted["employees"]


def run_change_stream(spark: SparkSession, root: str, source_dir: str, work: str | None = None,
                      as_of: dt.datetime | None = None, last_id: int | None = None,
                      files_per_batch: int | None = None, view: bool = False) -> str:
    """Apply the arriving requests to the staff table; returns the work folder."""
    work = work or new_output_root(spark, "change-stream")
    tables = load_tables(spark, root, "employees", "recruitment_info")
    when = as_of or default_as_of(read_table(spark, root, "employee_changes"))
    query = C.start_change_stream(spark, source_dir, _start_staff(spark, root), tables["recruitment_info"],
                                  largest_employee_id(tables["employees"]) if last_id is None else last_id, f"{work}/out",
                                  f"{work}/checkpoint", when, view, files_per_batch)
    query.awaitTermination()
    return work


def audit_stream(spark: SparkSession, root: str, source_dir: str, work: str | None = None,
                 as_of: dt.datetime | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The audit table the stream appended: one row per applied insert, update or delete."""
    work = run_change_stream(spark, root, source_dir, work, as_of, files_per_batch=files_per_batch)
    return C.audit_table(spark, f"{work}/out")


def employee_state_stream(spark: SparkSession, root: str, source_dir: str, work: str | None = None,
                          last_id: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The staff table kept current by the stream (upserts and deletes merged in)."""
    work = run_change_stream(spark, root, source_dir, work, last_id=last_id, files_per_batch=files_per_batch)
    salary = unique_by_key(read_table(spark, root, "salary_sheet"), "salary_id")
    # Pay rows of staff the stream deleted are removed along with them.
    write_table(C.salary_table(salary, f"{work}/out"), f"{work}/salary_sheet.parquet")
    return write_table(C.employees_table(spark, _start_staff(spark, root, materialize=False), f"{work}/out"), f"{work}/employees.parquet")


def change_activity_hourly_stream(spark: SparkSession, source_dir: str, work: str | None = None,
                                  lateness_hours: float = 6, files_per_batch: int | None = None) -> DataFrame:
    """Hourly counts of on-time requests; late ones are written to ``<work>/out/late``."""
    work = work or new_output_root(spark, "activity-stream")
    q = A.start_hourly_activity(spark, source_dir, f"{work}/out", f"{work}/checkpoint",
                                int(lateness_hours * 3600), files_per_batch)
    q.awaitTermination()
    return A.hourly_activity_table(spark, f"{work}/out")


def ingest_change_requests_stream(spark: SparkSession, source_dir: str, work: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """The clean request table: one row per change_id, re-deliveries dropped."""
    work = work or new_output_root(spark, "ingest-stream")
    q = A.start_ingest(spark, source_dir, f"{work}/out", f"{work}/checkpoint", files_per_batch)
    q.awaitTermination()
    return A.request_table(spark, f"{work}/out")
