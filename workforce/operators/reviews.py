"""Reviews of staff over time: postings, increments, pay bands, net changes and merged references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.text import text_key
from workforce.operators.ordinals import number_rows, prefix_max
from workforce.operators.summaries import department_staff
from workforce.schemas import EMPLOYEE_COLUMNS
from workforce.sources import unique_by_key
from workforce.sources.tables import materialize

REFERENCE_NAMES = {"departments": ("department_id", "dept_name"), "designations": ("designation_id", "designation"),
                   "job_locations": ("location_id", "posting_location")}


def posting_history(emp: DataFrame, rec: DataFrame, dept: DataFrame, desig: DataFrame) -> DataFrame:
    """Each employee's postings in id order, with department and title changes from one to the next."""
    staff = materialize(emp.select("employee_id").distinct(), "staff-ids")
    postings = rec.select("employee_id", "recruitment_id", "department_id", "designation_id").join(staff, "employee_id", "left_semi")
    numbered = materialize(number_rows(postings, ["employee_id"], ["recruitment_id"], out="posting_no"), "postings")
    before = numbered.select("employee_id", (F.col("posting_no") + 1).alias("posting_no"),
                             F.col("department_id").alias("previous_department_id"),
                             F.col("designation_id").alias("previous_designation_id"))
    later = F.col("posting_no") > 1
    changed = lambda column: later & ~F.col(column).eqNullSafe(F.col(f"previous_{column}"))
    return (numbered.join(before, ["employee_id", "posting_no"], "left")
            .join(dept.select("department_id", "dept_name"), "department_id", "left")
            .join(desig.select("designation_id", "designation"), "designation_id", "left")
            .select("employee_id", "recruitment_id", F.col("posting_no").cast("int").alias("posting_no"), "department_id",
                    "dept_name", "designation_id", "designation", "previous_department_id", "previous_designation_id",
                    changed("department_id").alias("department_changed"), changed("designation_id").alias("title_changed")))


def pay_bands(emp: DataFrame, rec: DataFrame, dept: DataFrame, sal: DataFrame, band_width: int = 10_000) -> DataFrame:
    """Staff and pay rows per department and band of basic salary; unknown salaries form a band.

    Pay rows are counted per employee and band first, so each counts once for a department however
    many postings lead there.
    """
    band = (F.floor(F.col("basic_salary") / band_width) * band_width).cast("long")
    per_staff = (unique_by_key(sal, "salary_id").groupBy("employee_id", band.alias("band_from"))
                 .agg(F.count("*").alias("rows")))
    return (department_staff(emp, rec, dept).join(materialize(per_staff, "staff-bands"), "employee_id")
            .groupBy("department_id", "band_from").agg(F.count("*").alias("headcount"), F.sum("rows").alias("pay_rows"))
            .join(dept.select("department_id", "dept_name"), "department_id")
            .select("department_id", "dept_name", "band_from", "headcount", "pay_rows"))


def salary_increments(sal: DataFrame) -> DataFrame:
    """Change of each employee's basic salary from the nearest earlier pay row that has one."""
    rows = unique_by_key(sal, "salary_id").select("salary_id", "employee_id", "basic_salary")
    known = F.when(F.col("basic_salary").isNotNull(), F.struct("salary_id", "basic_salary"))
    previous = prefix_max(rows, ["salary_id"], known, "_last", partition_by=["employee_id"])
    before = F.col("_last.basic_salary")
    increment = (F.col("basic_salary") - before).cast("decimal(20,4)")
    return previous.select("salary_id", "employee_id", "basic_salary", before.alias("previous_basic"), increment.alias("increment"),
                           F.when(before != 0, F.lit(100.0) * increment.cast("double") / before.cast("double")).alias("increment_percent"))


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Staff added, removed, and changed column by column, between two tables of one row per id."""
    old = before.select(F.col("employee_id").alias("old_id"), *[F.col(c).cast("string").alias(f"old_{c}") for c in EMPLOYEE_COLUMNS[1:]])
    new = after.select(F.col("employee_id").alias("new_id"), *[F.col(c).cast("string").alias(f"new_{c}") for c in EMPLOYEE_COLUMNS[1:]])
    both = old.join(new, old["old_id"] == new["new_id"], "full")
    none = F.lit(None).cast("string")
    entry = lambda change, column, a, b: F.struct(F.lit(change).alias("change"), column.alias("column_name"),
                                                  a.alias("old_value"), b.alias("new_value"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), entry("changed", F.lit(c), F.col(f"old_{c}"), F.col(f"new_{c}")))
        for c in EMPLOYEE_COLUMNS[1:]]))
    found = (F.when(F.col("old_id").isNull(), F.array(entry("added", none, none, none)))
             .when(F.col("new_id").isNull(), F.array(entry("removed", none, none, none))).otherwise(differing))
    return both.select(F.coalesce("new_id", "old_id").alias("employee_id"), F.explode(found).alias("_c")).select("employee_id", "_c.*")


def merge_references(tables: dict[str, DataFrame], rec: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Reference tables without entries of a name held before, the merged ids, and postings moved over.

    The smallest id of each name stays. Returns (tables, merged ids as table_name, old_id, new_id;
    postings).
    """
    kept, merged, postings = {}, [], rec
    for name, (key, label) in REFERENCE_NAMES.items():
        named = tables[name].select(F.col(key).alias("old_id"), text_key(label).alias("_name"))
        first = named.groupBy("_name").agg(F.min("old_id").alias("new_id"))
        moves = named.join(first, "_name").where(F.col("old_id") != F.col("new_id")).select("old_id", "new_id")
        moves = materialize(moves, "merged-references")
        kept[name] = tables[name].join(moves, tables[name][key] == moves["old_id"], "left_anti")
        merged.append(moves.select(F.lit(name).alias("table_name"), "old_id", "new_id"))
        postings = (postings.join(moves, postings[key] == moves["old_id"], "left")
                    .withColumn(key, F.coalesce("new_id", key)).select(*rec.columns))
    return kept, reduce(DataFrame.union, merged), postings
