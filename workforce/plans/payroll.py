"""Payroll runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators.payroll import next_pay_rows
from workforce.schemas import SALARY_COLUMNS
from workforce.session import new_output_root
from workforce.sources import load_tables, write_table


def next_pay_sheet(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the next pay sheet, and the stored pay rows with it, to a new folder.

    The stored table stays as it is until the new one is published in its place, so a failed run can be
    repeated without paying anyone twice.
    """
    t = load_tables(spark, root, "employees", "salary_sheet")
    out = out_root or new_output_root(spark, "pay-sheet")
    sheet = write_table(next_pay_rows(t["employees"], t["salary_sheet"]), f"{out}/next_pay_sheet.parquet")
    write_table(t["salary_sheet"].union(sheet.select(*SALARY_COLUMNS)), f"{out}/salary_sheet.parquet")
    return sheet


_LATEST = ", ".join(f"arg_max({c}, salary_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in SALARY_COLUMNS[2:])
NEXT_PAY_SHEET_SQL = f"""
WITH latest AS (SELECT employee_id, {_LATEST} FROM (SELECT DISTINCT * FROM salary_sheet)
                WHERE employee_id IN (SELECT employee_id FROM employees) GROUP BY employee_id)
SELECT CAST((SELECT max(salary_id) FROM salary_sheet) + row_number() OVER (ORDER BY employee_id) AS BIGINT) AS salary_id, latest.*,
       CAST({" + ".join(SALARY_COLUMNS[2:])} AS DECIMAL(19, 4)) AS gross_salary
FROM latest
"""
