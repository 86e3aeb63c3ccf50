"""Review jobs over the stored tables, with SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import integrity as I
from workforce.operators import reviews as V
from workforce.plans.changes import run_employee_changes
from workforce.schemas import BUSINESS_TABLES
from workforce.session import new_output_root
from workforce.sources import load_tables, unique_by_key, write_table
from workforce.sources.tables import materialize


def posting_history_by_employee(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, "employees", "recruitment_info", "departments", "designations")
    return V.posting_history(t["employees"], t["recruitment_info"], t["departments"], t["designations"])


POSTING_HISTORY_BY_EMPLOYEE_SQL = """
WITH r AS (
  SELECT employee_id, recruitment_id, CAST(row_number() OVER w AS INTEGER) AS posting_no, department_id, designation_id,
         lag(department_id) OVER w AS pd, lag(designation_id) OVER w AS pg
  FROM recruitment_info WHERE employee_id IN (SELECT employee_id FROM employees)
  WINDOW w AS (PARTITION BY employee_id ORDER BY recruitment_id))
SELECT r.employee_id, recruitment_id, posting_no, r.department_id, dept_name, r.designation_id, designation,
       pd AS previous_department_id, pg AS previous_designation_id,
       posting_no > 1 AND r.department_id IS DISTINCT FROM pd AS department_changed,
       posting_no > 1 AND r.designation_id IS DISTINCT FROM pg AS title_changed
FROM r LEFT JOIN departments d ON d.department_id = r.department_id
       LEFT JOIN designations g ON g.designation_id = r.designation_id
"""


def pay_band_distribution(spark: SparkSession, root: str, band_width: int = 10_000) -> DataFrame:
    t = load_tables(spark, root, "employees", "recruitment_info", "departments", "salary_sheet")
    return V.pay_bands(t["employees"], t["recruitment_info"], t["departments"], t["salary_sheet"], band_width)


PAY_BAND_DISTRIBUTION_SQL = """
WITH st AS (SELECT DISTINCT department_id, employee_id FROM recruitment_info
            WHERE employee_id IN (SELECT employee_id FROM employees)),
p AS (SELECT DISTINCT salary_id, employee_id, CAST(floor(basic_salary / 10000) * 10000 AS BIGINT) AS band_from FROM salary_sheet)
SELECT d.department_id, d.dept_name, band_from, count(DISTINCT p.employee_id) AS headcount, count(*) AS pay_rows
FROM st JOIN p ON p.employee_id = st.employee_id JOIN departments d ON d.department_id = st.department_id GROUP BY ALL
"""


def salary_increment_history(spark: SparkSession, root: str) -> DataFrame:
    return V.salary_increments(load_tables(spark, root, "salary_sheet")["salary_sheet"])


SALARY_INCREMENT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT salary_id, employee_id, basic_salary FROM salary_sheet),
p AS (SELECT *, last_value(basic_salary IGNORE NULLS) OVER (PARTITION BY employee_id ORDER BY salary_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_basic FROM s)
SELECT *, basic_salary - previous_basic AS increment, CASE WHEN previous_basic <> 0 THEN
       100.0::DOUBLE * (basic_salary - previous_basic)::DOUBLE / previous_basic::DOUBLE END AS increment_percent
FROM p
"""


def net_staff_changes(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    """Staff records before and after the change requests, for review before they are published."""
    t = load_tables(spark, root, *BUSINESS_TABLES)
    accepted, _ = I.validate_tables(t, only=["employees"])
    before = materialize(accepted["employees"], "staff-before")
    start = {"employees": before, "salary_sheet": unique_by_key(t["salary_sheet"], "salary_id")}
    return V.net_changes(before, run_employee_changes(spark, root, last_id, start=start, outputs=("employees",)).employees)


def merge_duplicate_reference_entries(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge reference entries of one name; write the three tables, the merged ids and the postings."""
    t = load_tables(spark, root, "departments", "designations", "job_locations", "recruitment_info")
    tables, merged, postings = V.merge_references(t, t["recruitment_info"])
    out = out_root or new_output_root(spark, "merged-references")
    for name, table in tables.items():
        write_table(table, f"{out}/{name}.parquet")
    write_table(merged, f"{out}/merged_ids.parquet")
    return write_table(postings, f"{out}/recruitment_info.parquet")


def _stays(table: str, key: str, name: str) -> str:
    return (f"coalesce((SELECT min(b.{key}) FROM {table} a JOIN {table} b ON lower(rtrim(a.{name})) = lower(rtrim(b.{name})) "
            f"WHERE a.{key} = r.{key}), r.{key}) AS {key}")


MERGE_DUPLICATE_REFERENCE_ENTRIES_SQL = f"""
SELECT recruitment_id, employee_id, {_stays("departments", "department_id", "dept_name")},
       {_stays("designations", "designation_id", "designation")},
       {_stays("job_locations", "location_id", "posting_location")}, description
FROM recruitment_info r
"""
