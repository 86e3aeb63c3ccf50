"""Non-default parameters: rankings ordered by joining date (ties), percentiles by another group."""

from decimal import Decimal

import pytest

from tests.oracle import assert_same
from workforce.operators import rankings as K
from workforce.sources import read_table

TIE = ("employee_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, present_address NULLS FIRST, "
       "permanent_address NULLS FIRST, mobile_no NULLS FIRST, email_address NULLS FIRST, emp_nid NULLS FIRST")

CASES = {
    "row_number": f"""SELECT CAST(row_number() OVER (PARTITION BY lower(rtrim(first_name))
        ORDER BY joining_date NULLS FIRST, {TIE}) AS INTEGER) AS row_number, first_name, employee_id,
        joining_date, mobile_no FROM (SELECT DISTINCT * FROM employees)""",
    "rank": """SELECT CAST(rank() OVER (PARTITION BY lower(rtrim(first_name)) ORDER BY joining_date NULLS FIRST)
        AS INTEGER) AS rank, first_name, employee_id, joining_date FROM (SELECT DISTINCT * FROM employees)""",
    "dense_rank": """SELECT CAST(dense_rank() OVER (PARTITION BY lower(rtrim(first_name)) ORDER BY joining_date NULLS FIRST)
        AS INTEGER) AS dense_rank, first_name, employee_id, joining_date FROM (SELECT DISTINCT * FROM employees)""",
    "ntile": f"""SELECT CAST(ntile(3) OVER (PARTITION BY lower(rtrim(first_name))
        ORDER BY joining_date NULLS FIRST, {TIE}) AS INTEGER) AS ntile, first_name, employee_id,
        joining_date, mobile_no FROM (SELECT DISTINCT * FROM employees)""",
}


@pytest.mark.parametrize("kind", sorted(CASES))
@pytest.mark.parametrize("spread", [False, True])
def test_first_name_rankings_by_joining_date(spark, odd_root, kind, spread):
    emp = read_table(spark, odd_root, "employees")
    if spread:
        spark.conf.set("spark.workforce.window.maxGroupRows", "0")
    try:
        df = K.first_name_ranking(emp, kind, "joining_date", n=3)
        assert_same(df, odd_root, CASES[kind])
    finally:
        spark.conf.unset("spark.workforce.window.maxGroupRows")


def test_order_by_is_checked(spark, odd_root):
    with pytest.raises(ValueError):
        K.first_name_ranking(read_table(spark, odd_root, "employees"), "rank", "last_name")


def test_percentiles_by_another_group(spark, odd_root):
    sal = read_table(spark, odd_root, "salary_sheet")
    cont = K.basic_salary_percentile_cont(sal, Decimal("0.25"), group="mobile_bill")
    sql = """
    WITH s AS (SELECT DISTINCT * FROM salary_sheet),
    v AS (SELECT mobile_bill, basic_salary,
                 row_number() OVER (PARTITION BY mobile_bill ORDER BY basic_salary, salary_id) AS i,
                 count(*) OVER (PARTITION BY mobile_bill) AS n FROM s WHERE basic_salary IS NOT NULL),
    g AS (SELECT mobile_bill, max(n) AS n,
                 max(CASE WHEN i = floor((n - 1) * 0.25) + 1 THEN basic_salary END) AS xlo,
                 max(CASE WHEN i = floor((n - 1) * 0.25) + 2 THEN basic_salary END) AS xhi
          FROM v GROUP BY mobile_bill)
    SELECT s.salary_id, s.employee_id, s.basic_salary,
           CAST(g.xlo + ((g.n - 1) * 0.25 - floor((g.n - 1) * 0.25)) * (coalesce(g.xhi, g.xlo) - g.xlo) AS DOUBLE)
             AS percentile_cont
    FROM s LEFT JOIN g ON s.mobile_bill = g.mobile_bill"""
    assert_same(cont, odd_root, sql)
    disc = K.basic_salary_percentile_disc(sal, Decimal("0.9"), group="mobile_bill")
    rows = disc.select("percentile_disc").distinct().collect()
    assert len(rows) >= 1
