"""Numbers from a stored counter that goes on where the last run stopped.

A counter is a folder with one small row for every run: its name, the last number issued by then and how
many it issued. These rows are written after the numbers, so runs that broke off have issued nothing, and
a run that is noted already is not repeated. Only one job at a time may use a counter.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators.ordinals import number_rows

RUNS = "run int, last_value long, issued long, status string, numbers string"
NUMBERS = "id long, run int, seq long"


def counter_runs(spark: SparkSession, counter: str) -> DataFrame:
    """All runs of the counter in the folder ``counter``; status is issued, or failed for lack of numbers."""
    try:
        return spark.read.schema(RUNS).parquet(f"{counter}/runs")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS)


def issued_numbers(spark: SparkSession, counter: str) -> DataFrame:
    """(id, run, seq) of every number issued so far."""
    folders = [r[0] for r in counter_runs(spark, counter).where("issued > 0").select("numbers").distinct().collect()]
    return spark.read.schema(NUMBERS).parquet(*folders) if folders else spark.createDataFrame([], NUMBERS)


def issue_numbers(ids: DataFrame, counter: str, max_value: int = 99_999) -> DataFrame:
    """Number ``ids`` (id, run) run by run, NULL last, and each run in id order; all numbers so far.

    The first run goes on after the last number stored, the very first number is 1. A run that would go
    beyond ``max_value`` fails as a whole and leaves the counter where it is. Runs noted already issue
    nothing, and an id that holds a number gets no other.
    """
    spark = ids.sparkSession
    noted = {r.run: r.last_value for r in counter_runs(spark, counter).collect()}
    held = issued_numbers(spark, counter).select("id")
    new = ids.select("id", "run").distinct().join(held, "id", "left_anti")
    last, folder, starts, rows = max(noted.values(), default=0), f"{counter}/numbers-{uuid.uuid4().hex[:12]}", [], []
    for run, count in new.groupBy("run").count().orderBy(F.col("run").asc_nulls_last()).collect():
        if run in noted:
            continue
        fits = last + count <= max_value
        if fits:
            starts.append((run, last))
            last += count
        rows.append((run, last, count, "issued", folder) if fits else (run, last, 0, "failed", None))
    if starts:
        # One row for each run.
        before = F.broadcast(spark.createDataFrame(starts, "to_run int, last long"))
        given = number_rows(new, ["run"], ["id"], "place").join(before, F.col("run").eqNullSafe(F.col("to_run")))
        given.select("id", "run", (F.col("last") + F.col("place")).alias("seq")).write.parquet(folder)
    if rows:
        spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("append").parquet(f"{counter}/runs")
    return issued_numbers(spark, counter)
