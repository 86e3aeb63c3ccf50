"""The next pay sheet and the attendance sheet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.ordinals import consecutive_ids
from workforce.schemas import PAY_COMPONENTS, SALARY_COLUMNS
from workforce.sources import unique_by_key


def next_pay_rows(emp: DataFrame, sal: DataFrame) -> DataFrame:
    """One new pay row for each employee with pay rows, each amount the latest that is not NULL.

    New salary_ids follow the largest one, in employee_id order.
    """
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("salary_id"))).alias(c) for c in PAY_COMPONENTS]
    staff = emp.select("employee_id").distinct()
    paid = unique_by_key(sal, "salary_id").groupBy("employee_id").agg(*latest).join(staff, "employee_id", "left_semi")
    last = sal.agg(F.coalesce(F.max("salary_id"), F.lit(0))).first()[0]
    gross = reduce(lambda a, b: a + b, [F.col(c) for c in PAY_COMPONENTS])
    return consecutive_ids(paid, ["employee_id"], last, out="salary_id").select(*SALARY_COLUMNS, gross.cast("decimal(19,4)").alias("gross_salary"))


def attendance(emp: DataFrame, stamps: DataFrame) -> DataFrame:
    """Per employee and day: when they came and left, and how long they worked.

    ``stamps`` has employee_id and ts; stamps of a day mean coming and leaving by turns, in time order.
    Repeated stamps count once. The last coming of an odd number of stamps adds no time.
    """
    stamps = stamps.where("employee_id IS NOT NULL AND ts IS NOT NULL").distinct().withColumn("work_date", F.to_date("ts"))
    stamps = stamps.join(emp.select("employee_id").distinct(), "employee_id", "left_semi")
    day = Window.partitionBy("employee_id", "work_date").orderBy("ts")
    turns = stamps.withColumns({"place": F.row_number().over(day), "before": F.lag("ts").over(day)})
    # Of times within one day, so no time zone is needed.
    micros = lambda c: (F.hour(c) * 60 + F.minute(c)).cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(c)) * 1_000_000).cast("long")
    worked = F.sum(F.when(F.col("place") % 2 == 0, micros("ts") - micros("before")).otherwise(F.lit(0)))
    return turns.groupBy("employee_id", "work_date").agg(
        F.count("*").alias("stamps"), F.min("ts").alias("first_stamp"), F.max("ts").alias("last_stamp"),
        F.floor(worked / 60_000_000).alias("worked_minutes"), (F.count("*") % 2 == 0).alias("complete"))
