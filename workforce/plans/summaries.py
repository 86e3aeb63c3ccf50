"""Aggregate report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import summaries as S
from workforce.sources import read_table

_SAL = "(SELECT DISTINCT * FROM salary_sheet)"
_GROSS = "CAST(s.basic_salary + s.house_rent + s.medical + s.mobile_bill + s.travel_allowance AS DECIMAL(19,4))"
# Department staff: distinct (department, employee) with an employees row and a real department.
_STAFF = """(SELECT DISTINCT r.department_id, r.employee_id FROM recruitment_info r
  WHERE r.employee_id IN (SELECT employee_id FROM employees)
    AND r.department_id IN (SELECT department_id FROM departments))"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def salary_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.salary_summary(_t(spark, root, "salary_sheet"))


SALARY_SUMMARY_SQL = f"""
SELECT count(basic_salary) AS basics, CAST(sum(house_rent) AS DECIMAL(19,4)) AS total_house_rent,
       CAST(CAST(CAST(sum(medical) * 10000 AS HUGEINT) // count(medical) AS DECIMAL(38,0)) / 10000
            AS DECIMAL(19,4)) AS avg_medical
FROM {_SAL}
"""


def gross_salary_per_row(spark: SparkSession, root: str) -> DataFrame:
    return S.gross_salary_per_row(_t(spark, root, "salary_sheet"))


GROSS_SALARY_PER_ROW_SQL = f"SELECT s.salary_id, s.employee_id, {_GROSS} AS gross_salary FROM {_SAL} s"


def recruitment_total(spark: SparkSession, root: str) -> DataFrame:
    return S.recruitment_total(_t(spark, root, "recruitment_info"))


RECRUITMENT_TOTAL_SQL = """
SELECT CAST(sum(recruitment_id) AS DECIMAL(38,0)) AS id_sum, count(*) AS postings FROM recruitment_info
"""


def headcount_by_address(spark: SparkSession, root: str) -> DataFrame:
    return S.headcount_by_address(_t(spark, root, "employees"))


HEADCOUNT_BY_ADDRESS_SQL = """
SELECT min(present_address) AS present_address, count(DISTINCT employee_id) AS headcount
FROM employees WHERE joining_date > DATE '2018-07-07'
GROUP BY lower(rtrim(present_address)) HAVING count(DISTINCT employee_id) > 0
"""


def max_basic_salary(spark: SparkSession, root: str) -> DataFrame:
    return S.max_basic_salary(_t(spark, root, "salary_sheet"))


MAX_BASIC_SALARY_SQL = "SELECT employee_id, max(basic_salary) AS max_basic FROM salary_sheet GROUP BY employee_id"

_RENT_ROWS = f"(SELECT * FROM {_SAL} WHERE employee_id IN (SELECT employee_id FROM employees))"


def rent_cube(spark: SparkSession, root: str) -> DataFrame:
    return S.rent_cube(_t(spark, root, "salary_sheet"), _t(spark, root, "employees"))


RENT_CUBE_SQL = f"""
SELECT employee_id, CAST(sum(house_rent) AS DECIMAL(19,4)) AS total_house_rent
FROM {_RENT_ROWS} GROUP BY CUBE (employee_id) HAVING count(*) > 0
"""


def rent_rollup(spark: SparkSession, root: str) -> DataFrame:
    return S.rent_rollup(_t(spark, root, "salary_sheet"), _t(spark, root, "employees"))


RENT_ROLLUP_SQL = f"""
SELECT employee_id, CAST(sum(house_rent) AS DECIMAL(19,4)) AS total_house_rent
FROM {_RENT_ROWS} GROUP BY ROLLUP (employee_id) HAVING count(*) > 0
"""


def rent_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    return S.rent_grouping_sets(_t(spark, root, "salary_sheet"), _t(spark, root, "employees"))


RENT_GROUPING_SETS_SQL = f"""
SELECT employee_id, CAST(NULL AS DATE) AS joining_date, CAST(sum(house_rent) AS DECIMAL(19,4)) AS total_house_rent
FROM {_RENT_ROWS} GROUP BY employee_id
UNION ALL
SELECT CAST(NULL AS BIGINT), d.joining_date, CAST(sum(s.house_rent) AS DECIMAL(19,4))
FROM {_RENT_ROWS} s JOIN (SELECT DISTINCT employee_id, joining_date FROM employees) d
  ON s.employee_id = d.employee_id
GROUP BY d.joining_date
"""


def department_payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.department_payroll_summary(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                                        _t(spark, root, "departments"), _t(spark, root, "salary_sheet"))


DEPARTMENT_PAYROLL_SUMMARY_SQL = f"""
WITH st AS {_STAFF},
pay AS (SELECT s.salary_id, s.employee_id, {_GROSS} AS gross FROM {_SAL} s),
agg AS (
  SELECT st.department_id, count(DISTINCT st.employee_id) AS headcount, count(p.gross) AS pay_rows,
         CAST(sum(p.gross) AS DECIMAL(38,4)) AS total_gross
  FROM st LEFT JOIN pay p ON p.employee_id = st.employee_id GROUP BY st.department_id)
SELECT a.department_id, d.dept_name, a.headcount, a.pay_rows, a.total_gross,
       CASE WHEN a.pay_rows > 0 THEN CAST(CAST(CAST(a.total_gross * 10000 AS HUGEINT) // a.pay_rows
            AS DECIMAL(38,0)) / 10000 AS DECIMAL(19,4)) END AS avg_gross
FROM agg a JOIN departments d ON a.department_id = d.department_id
"""


def top_paid_per_department(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return S.top_paid_per_department(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                                     _t(spark, root, "departments"), _t(spark, root, "salary_sheet"), k)


TOP_PAID_PER_DEPARTMENT_SQL = f"""
WITH st AS {_STAFF},
best AS (SELECT s.employee_id, max({_GROSS}) AS max_gross FROM {_SAL} s GROUP BY s.employee_id),
r AS (SELECT st.department_id, st.employee_id, b.max_gross,
             CAST(rank() OVER (PARTITION BY st.department_id ORDER BY b.max_gross DESC) AS INTEGER) AS rank
      FROM st JOIN best b ON b.employee_id = st.employee_id WHERE b.max_gross IS NOT NULL)
SELECT department_id, employee_id, CAST(max_gross AS DECIMAL(19,4)) AS max_gross, rank FROM r WHERE rank <= 3
"""


def approx_gross_percentiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_gross_percentiles_by_department(
        _t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
        _t(spark, root, "departments"), _t(spark, root, "salary_sheet"))


def headcount_by_location_and_title(spark: SparkSession, root: str) -> DataFrame:
    return S.headcount_by_location_and_title(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                                             _t(spark, root, "job_locations"), _t(spark, root, "designations"))


HEADCOUNT_BY_LOCATION_AND_TITLE_SQL = """
WITH p AS (SELECT DISTINCT r.location_id, r.designation_id, r.employee_id FROM recruitment_info r
           WHERE r.employee_id IN (SELECT employee_id FROM employees)
             AND r.location_id IN (SELECT location_id FROM job_locations)
             AND r.designation_id IN (SELECT designation_id FROM designations)),
c AS (SELECT location_id, designation_id, count(DISTINCT employee_id) AS headcount
      FROM p GROUP BY CUBE (location_id, designation_id) HAVING count(*) > 0)
SELECT c.location_id, l.posting_location, c.designation_id, g.designation, c.headcount
FROM c LEFT JOIN job_locations l ON l.location_id = c.location_id
LEFT JOIN designations g ON g.designation_id = c.designation_id
"""


def change_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.change_activity_daily(_t(spark, root, "employee_changes"))


CHANGE_ACTIVITY_DAILY_SQL = """
SELECT CAST(change_ts AS DATE) AS day, lower(rtrim(op)) AS op, count(DISTINCT change_id) AS requests,
       count(DISTINCT CASE WHEN employee_id <> 0 THEN employee_id END) AS staff
FROM employee_changes GROUP BY 1, 2
"""


def approx_changed_employees_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_changed_employees_daily(_t(spark, root, "employee_changes"))


def joining_cohorts_by_department(spark: SparkSession, root: str) -> DataFrame:
    return S.joining_cohorts_by_department(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                                           _t(spark, root, "departments"))


JOINING_COHORTS_BY_DEPARTMENT_SQL = f"""
WITH st AS {_STAFF},
y AS (SELECT DISTINCT employee_id, CAST(year(joining_date) AS INTEGER) AS joining_year FROM employees),
r AS (SELECT st.department_id, y.joining_year, count(DISTINCT st.employee_id) AS headcount,
             CAST(GROUPING(st.department_id, y.joining_year) AS INTEGER) AS level
      FROM st JOIN y ON y.employee_id = st.employee_id
      GROUP BY ROLLUP (st.department_id, y.joining_year) HAVING count(*) > 0)
SELECT r.department_id, d.dept_name, r.joining_year, r.headcount, r.level
FROM r LEFT JOIN departments d ON d.department_id = r.department_id
"""


def department_pay_components(spark: SparkSession, root: str) -> DataFrame:
    return S.department_pay_components(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                                       _t(spark, root, "departments"), _t(spark, root, "salary_sheet"))


DEPARTMENT_PAY_COMPONENTS_SQL = f"""
WITH st AS {_STAFF},
p AS (SELECT s.* FROM {_SAL} s WHERE {_GROSS} IS NOT NULL),
a AS (SELECT st.department_id, CAST(sum(p.basic_salary) AS DECIMAL(38,4)) AS basic_salary,
             CAST(sum(p.house_rent) AS DECIMAL(38,4)) AS house_rent, CAST(sum(p.medical) AS DECIMAL(38,4)) AS medical,
             CAST(sum(p.mobile_bill) AS DECIMAL(38,4)) AS mobile_bill,
             CAST(sum(p.travel_allowance) AS DECIMAL(38,4)) AS travel_allowance
      FROM st JOIN p ON p.employee_id = st.employee_id GROUP BY st.department_id)
SELECT a.department_id, d.dept_name, a.basic_salary, a.house_rent, a.medical, a.mobile_bill, a.travel_allowance,
       CAST(a.basic_salary + a.house_rent + a.medical + a.mobile_bill + a.travel_allowance AS DECIMAL(38,4)) AS gross_total
FROM a JOIN departments d ON d.department_id = a.department_id
"""
