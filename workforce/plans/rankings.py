"""Window report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import rankings as K
from workforce.sources import read_table

_EMP = "(SELECT DISTINCT * FROM employees)"
_SAL = "(SELECT DISTINCT * FROM salary_sheet)"
_TIE = ("first_name NULLS FIRST, last_name NULLS FIRST, present_address NULLS FIRST, "
        "permanent_address NULLS FIRST, mobile_no NULLS FIRST, email_address NULLS FIRST, "
        "emp_nid NULLS FIRST")


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def first_name_row_numbers(spark: SparkSession, root: str, order_by: str = "employee_id") -> DataFrame:
    return K.first_name_ranking(_emp(spark, root), "row_number", order_by)


FIRST_NAME_ROW_NUMBERS_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY lower(rtrim(first_name))
            ORDER BY employee_id NULLS FIRST, joining_date NULLS FIRST, {_TIE}) AS INTEGER) AS row_number,
       first_name, employee_id, joining_date, mobile_no
FROM {_EMP}
"""


def first_name_ranks(spark: SparkSession, root: str, order_by: str = "employee_id") -> DataFrame:
    return K.first_name_ranking(_emp(spark, root), "rank", order_by)


FIRST_NAME_RANKS_SQL = f"""
SELECT CAST(rank() OVER (PARTITION BY lower(rtrim(first_name)) ORDER BY employee_id NULLS FIRST) AS INTEGER) AS rank,
       first_name, employee_id, joining_date
FROM {_EMP}
"""


def first_name_dense_ranks(spark: SparkSession, root: str, order_by: str = "employee_id") -> DataFrame:
    return K.first_name_ranking(_emp(spark, root), "dense_rank", order_by)


FIRST_NAME_DENSE_RANKS_SQL = f"""
SELECT CAST(dense_rank() OVER (PARTITION BY lower(rtrim(first_name)) ORDER BY employee_id NULLS FIRST) AS INTEGER) AS dense_rank,
       first_name, employee_id, joining_date
FROM {_EMP}
"""


def first_name_ntiles(spark: SparkSession, root: str, n: int = 4, order_by: str = "employee_id") -> DataFrame:
    return K.first_name_ranking(_emp(spark, root), "ntile", order_by, n)


FIRST_NAME_NTILES_SQL = f"""
SELECT CAST(ntile(4) OVER (PARTITION BY lower(rtrim(first_name))
            ORDER BY employee_id NULLS FIRST, joining_date NULLS FIRST, {_TIE}) AS INTEGER) AS ntile,
       first_name, employee_id, joining_date, mobile_no
FROM {_EMP}
"""


def mobile_first_value(spark: SparkSession, root: str) -> DataFrame:
    return K.mobile_first_value(_emp(spark, root))


MOBILE_FIRST_VALUE_SQL = f"""
SELECT employee_id, mobile_no, first_name,
       first_value(first_name) OVER (PARTITION BY lower(rtrim(mobile_no))
         ORDER BY employee_id NULLS FIRST, {_TIE.replace("mobile_no NULLS FIRST, ", "")}, mobile_no NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_in_group
FROM {_EMP}
"""


def mobile_last_value(spark: SparkSession, root: str) -> DataFrame:
    return K.mobile_last_value(_emp(spark, root))


MOBILE_LAST_VALUE_SQL = f"""
WITH e AS {_EMP},
ranked AS (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(mobile_no)), employee_id
             ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, joining_date DESC NULLS LAST,
                      present_address DESC NULLS LAST, permanent_address DESC NULLS LAST,
                      mobile_no DESC NULLS LAST, email_address DESC NULLS LAST, emp_nid DESC NULLS LAST) AS rn
           FROM e)
SELECT e.employee_id, e.mobile_no, e.first_name, r.first_name AS last_so_far
FROM e JOIN ranked r ON lower(rtrim(e.mobile_no)) = lower(rtrim(r.mobile_no))
  AND e.employee_id = r.employee_id AND r.rn = 1
"""


def joining_date_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return K.joining_date_distribution(_emp(spark, root), "percent_rank")


JOINING_DATE_PERCENT_RANK_SQL = f"""
SELECT employee_id, joining_date, last_name,
       CAST(percent_rank() OVER (PARTITION BY joining_date ORDER BY employee_id) AS DOUBLE) AS percent_rank
FROM {_EMP}
"""


def joining_date_cume_dist(spark: SparkSession, root: str) -> DataFrame:
    return K.joining_date_distribution(_emp(spark, root), "cume_dist")


JOINING_DATE_CUME_DIST_SQL = f"""
SELECT employee_id, joining_date, last_name,
       CAST(cume_dist() OVER (PARTITION BY joining_date ORDER BY employee_id) AS DOUBLE) AS cume_dist
FROM {_EMP}
"""


def basic_salary_percentile_cont(spark: SparkSession, root: str) -> DataFrame:
    return K.basic_salary_percentile_cont(read_table(spark, root, "salary_sheet"))


BASIC_SALARY_PERCENTILE_CONT_SQL = f"""
WITH s AS {_SAL},
v AS (SELECT employee_id, basic_salary,
             row_number() OVER (PARTITION BY employee_id ORDER BY basic_salary, salary_id) AS i,
             count(*) OVER (PARTITION BY employee_id) AS n
      FROM s WHERE basic_salary IS NOT NULL),
g AS (SELECT employee_id, max(n) AS n,
             max(CASE WHEN i = floor((n - 1) * 0.4) + 1 THEN basic_salary END) AS xlo,
             max(CASE WHEN i = floor((n - 1) * 0.4) + 2 THEN basic_salary END) AS xhi
      FROM v GROUP BY employee_id)
SELECT s.salary_id, s.employee_id, s.basic_salary,
       CAST(g.xlo + ((g.n - 1) * 0.4 - floor((g.n - 1) * 0.4)) * (coalesce(g.xhi, g.xlo) - g.xlo) AS DOUBLE)
         AS percentile_cont
FROM s LEFT JOIN g ON s.employee_id = g.employee_id
"""


def basic_salary_percentile_disc(spark: SparkSession, root: str) -> DataFrame:
    return K.basic_salary_percentile_disc(read_table(spark, root, "salary_sheet"))


BASIC_SALARY_PERCENTILE_DISC_SQL = f"""
WITH s AS {_SAL},
v AS (SELECT employee_id, basic_salary,
             row_number() OVER (PARTITION BY employee_id ORDER BY basic_salary, salary_id) AS i,
             count(*) OVER (PARTITION BY employee_id) AS n
      FROM s WHERE basic_salary IS NOT NULL),
g AS (SELECT employee_id, max(basic_salary) AS p FROM v WHERE i = greatest(ceil(n * 0.5), 1) GROUP BY employee_id)
SELECT s.salary_id, s.employee_id, s.basic_salary, CAST(g.p AS DECIMAL(19,4)) AS percentile_disc
FROM s LEFT JOIN g ON s.employee_id = g.employee_id
"""
