"""Aggregate reports over pay rows, postings and change requests.

Pay is summed per employee first (a partial, map-side aggregate that a hot employee cannot skew),
and only those per-employee rows meet postings or are rolled up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.money import MONEY, gross_pay, truncated_average
from workforce.functions.text import text_key
from workforce.sources import unique_by_key


def salary_summary(sal: DataFrame) -> DataFrame:
    pay = unique_by_key(sal, "salary_id")
    agg = pay.agg(F.count("basic_salary").alias("basics"),
                  F.sum("house_rent").alias("_rent"),
                  F.sum("medical").alias("_med"), F.count("medical").alias("_nmed"))
    return agg.select("basics", F.col("_rent").cast(MONEY).alias("total_house_rent"),
                      truncated_average(F.col("_med"), F.col("_nmed")).alias("avg_medical"))


def gross_salary_per_row(sal: DataFrame) -> DataFrame:
    return unique_by_key(sal, "salary_id").select("salary_id", "employee_id",
                                                  gross_pay().alias("gross_salary"))


def recruitment_total(rec: DataFrame) -> DataFrame:
    return rec.agg(F.sum(F.col("recruitment_id").cast("decimal(38,0)")).alias("id_sum"),
                   F.count(F.lit(1)).alias("postings"))


def headcount_by_address(emp: DataFrame, joined_after: dt.date = dt.date(2018, 7, 7),
                         min_count: int = 0) -> DataFrame:
    """Distinct staff joined after a date, by present address (text key), above a minimum count."""
    rows = emp.where(F.col("joining_date") > F.lit(joined_after)).withColumn(
        "_k", text_key("present_address"))
    # Counts come from distinct (key, id) pairs through a hash aggregate; the text label (a min over
    # strings, which plans as a sort-based aggregate) is taken over distinct spellings only.
    counts = rows.select("_k", "employee_id").distinct().groupBy("_k").agg(
        F.count(F.lit(1)).alias("headcount"))
    labels = rows.select("_k", "present_address").distinct().groupBy("_k").agg(
        F.min("present_address").alias("present_address"))
    joined = counts.alias("c").join(labels.alias("l"), F.col("c._k").eqNullSafe(F.col("l._k")))
    return (joined.where(F.col("headcount") > min_count)
            .select(F.col("l.present_address").alias("present_address"), "headcount"))


def max_basic_salary(sal: DataFrame) -> DataFrame:
    return sal.groupBy("employee_id").agg(F.max("basic_salary").alias("max_basic"))


def _rent_per_employee(sal: DataFrame, emp: DataFrame) -> DataFrame:
    """House rent summed per employee over distinct pay rows of existing staff."""
    per_emp = (unique_by_key(sal, "salary_id").groupBy("employee_id")
               .agg(F.sum("house_rent").alias("_rent")))
    return per_emp.join(emp.select("employee_id").distinct(), "employee_id", "left_semi")


def rent_cube(sal: DataFrame, emp: DataFrame) -> DataFrame:
    per_emp = _rent_per_employee(sal, emp)
    return (per_emp.cube("employee_id").agg(F.sum("_rent").cast(MONEY).alias("total_house_rent")))


def rent_rollup(sal: DataFrame, emp: DataFrame) -> DataFrame:
    per_emp = _rent_per_employee(sal, emp)
    return (per_emp.rollup("employee_id").agg(F.sum("_rent").cast(MONEY).alias("total_house_rent")))


def rent_grouping_sets(sal: DataFrame, emp: DataFrame) -> DataFrame:
    """Rent per employee, and separately per joining date; no grand total.

    An employee with rows carrying two dates counts under each date, but only once under its id,
    so the two sets are separate aggregates over the per-employee sums.
    """
    per_emp = _rent_per_employee(sal, emp)
    by_emp = per_emp.select("employee_id", F.lit(None).cast("date").alias("joining_date"),
                            F.col("_rent").cast(MONEY).alias("total_house_rent"))
    dates = emp.select("employee_id", "joining_date").distinct()
    by_date = (per_emp.join(dates, "employee_id").groupBy("joining_date")
               .agg(F.sum("_rent").cast(MONEY).alias("total_house_rent"))
               .select(F.lit(None).cast("long").alias("employee_id"), "joining_date",
                       "total_house_rent"))
    return by_emp.unionByName(by_date)


def department_staff(emp: DataFrame, rec: DataFrame, dept: DataFrame) -> DataFrame:
    """Distinct (department_id, employee_id): staff with an employees row posted to a real department."""
    return (rec.select("department_id", "employee_id")
            .join(emp.select("employee_id").distinct(), "employee_id", "left_semi")
            .join(dept.select("department_id"), "department_id", "left_semi")
            .distinct())


def pay_rows_with_gross(sal: DataFrame) -> DataFrame:
    return unique_by_key(sal, "salary_id").select("salary_id", "employee_id",
                                                  gross_pay().alias("gross"))


def department_payroll_summary(emp: DataFrame, rec: DataFrame, dept: DataFrame,
                               sal: DataFrame) -> DataFrame:
    """Headcount, pay rows, total and average gross per department.

    Gross is totalled per employee first; each employee then adds its totals once per department
    it is posted to, so pay is never summed across postings.
    """
    staff = department_staff(emp, rec, dept)
    per_emp = (pay_rows_with_gross(sal).groupBy("employee_id")
               .agg(F.count("gross").alias("_n"), F.sum("gross").alias("_total")))
    per_dept = (staff.join(per_emp, "employee_id", "left").groupBy("department_id")
                .agg(F.count(F.lit(1)).alias("headcount"),
                     F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("pay_rows"),
                     F.sum("_total").cast("decimal(38,4)").alias("total_gross")))
    return (per_dept.join(dept.select("department_id", "dept_name"), "department_id")
            .select("department_id", "dept_name", "headcount", "pay_rows", "total_gross",
                    truncated_average(F.col("total_gross"), F.col("pay_rows")).alias("avg_gross")))


def top_paid_per_department(emp: DataFrame, rec: DataFrame, dept: DataFrame, sal: DataFrame,
                            k: int = 3) -> DataFrame:
    """Top k staff per department by their largest gross pay row, ties at the boundary kept.

    Spark keeps only the first k ranks of each department before it moves rows, so a department
    that holds a large share of all staff does no harm.
    """
    staff = department_staff(emp, rec, dept)
    best = (pay_rows_with_gross(sal).groupBy("employee_id").agg(F.max("gross").alias("max_gross"))
            .where(F.col("max_gross").isNotNull()))
    order = Window.partitionBy("department_id").orderBy(F.desc("max_gross"))
    ranked = staff.join(best, "employee_id").withColumn("rank", F.rank().over(order))
    return (ranked.where(F.col("rank") <= k)
            .select("department_id", "employee_id", F.col("max_gross").cast(MONEY).alias("max_gross"),
                    "rank"))


def approx_gross_percentiles_by_department(emp: DataFrame, rec: DataFrame, dept: DataFrame,
                                           sal: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of gross pay per department (a mergeable quantile sketch per group)."""
    staff = department_staff(emp, rec, dept)
    rows = (staff.join(pay_rows_with_gross(sal).where(F.col("gross").isNotNull()), "employee_id")
            .select("department_id", "gross"))
    q = F.percentile_approx("gross", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("department_id").agg(q.alias("_q"))
            .select("department_id", *[F.col("_q")[i].cast(MONEY).alias(n)
                                       for i, n in enumerate(["p25", "p50", "p75"])]))


def headcount_by_location_and_title(emp: DataFrame, rec: DataFrame, loc: DataFrame,
                                    desig: DataFrame) -> DataFrame:
    """Distinct posted staff by location and title, with both subtotals and a grand total."""
    posted = (rec.select("location_id", "designation_id", "employee_id")
              .join(emp.select("employee_id").distinct(), "employee_id", "left_semi")
              .join(loc.select("location_id"), "location_id", "left_semi")
              .join(desig.select("designation_id"), "designation_id", "left_semi")
              .distinct())
    cube = posted.cube("location_id", "designation_id").agg(
        F.countDistinct("employee_id").alias("headcount"))
    return (cube.join(loc.select("location_id", "posting_location"), "location_id", "left")
            .join(desig.select("designation_id", "designation"), "designation_id", "left")
            .select("location_id", "posting_location", "designation_id", "designation", "headcount"))


def change_activity_daily(changes: DataFrame) -> DataFrame:
    reqs = unique_by_key(changes, "change_id")
    staff_id = F.when(F.col("employee_id") != 0, F.col("employee_id"))
    return (reqs.select(F.to_date("change_ts").alias("day"), text_key("op").alias("op"),
                        "change_id", staff_id.alias("_sid"))
            .groupBy("day", "op")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("_sid").alias("staff")))


def approx_changed_employees_daily(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct staff touched per day by updates or deletes, from a HyperLogLog++ sketch."""
    reqs = (changes.where(text_key("op").isin("update", "delete") & F.col("employee_id").isNotNull())
            .select(F.to_date("change_ts").alias("day"), "employee_id"))
    return reqs.groupBy("day").agg(F.approx_count_distinct("employee_id", rsd).alias("staff"))


def joining_cohorts_by_department(emp: DataFrame, rec: DataFrame, dept: DataFrame) -> DataFrame:
    """Posted staff by department and joining year, with department subtotals and a grand total.

    Headcounts are distinct staff ids, so a subtotal counts a person once even when their rows
    carry joining dates in two years.
    """
    staff = department_staff(emp, rec, dept)
    years = emp.select("employee_id", F.year("joining_date").alias("joining_year")).distinct()
    rolled = (staff.join(years, "employee_id").rollup("department_id", "joining_year")
              .agg(F.countDistinct("employee_id").alias("headcount"),
                   F.grouping_id().alias("_level")))
    return (rolled.join(dept.select("department_id", "dept_name"), "department_id", "left")
            .select("department_id", "dept_name", "joining_year", "headcount",
                    F.col("_level").cast("int").alias("level")))


def department_pay_components(emp: DataFrame, rec: DataFrame, dept: DataFrame, sal: DataFrame) -> DataFrame:
    """Each department's pay bill split into its five components.

    Pay rows are those of department_payroll_summary with a non-NULL gross, each counted once per
    department; components are totalled per employee first, then per department.
    """
    staff = department_staff(emp, rec, dept)
    pay = unique_by_key(sal, "salary_id").where(gross_pay().isNotNull())
    comps = ["basic_salary", "house_rent", "medical", "mobile_bill", "travel_allowance"]
    per_emp = pay.groupBy("employee_id").agg(*[F.sum(c).alias(c) for c in comps])
    per_dept = staff.join(per_emp, "employee_id").groupBy("department_id").agg(
        *[F.sum(c).cast("decimal(38,4)").alias(c) for c in comps])
    total = sum((F.col(c) for c in comps[1:]), F.col(comps[0])).cast("decimal(38,4)")
    return (per_dept.join(dept.select("department_id", "dept_name"), "department_id")
            .select("department_id", "dept_name", *comps, total.alias("gross_total")))
