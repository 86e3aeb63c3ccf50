"""Report jobs: joins, filters and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import reports as R
from workforce.sources import read_table

_EMP = "(SELECT DISTINCT * FROM employees)"
_SAL = "(SELECT DISTINCT * FROM salary_sheet)"
_GROSS = "CAST(s.basic_salary + s.house_rent + s.medical + s.mobile_bill + s.travel_allowance AS DECIMAL(19,4))"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def payroll_roster(spark: SparkSession, root: str) -> DataFrame:
    return R.payroll_roster(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                            _t(spark, root, "departments"), _t(spark, root, "designations"),
                            _t(spark, root, "salary_sheet"))


PAYROLL_ROSTER_SQL = f"""
SELECT e.employee_id, e.first_name, e.joining_date, e.email_address, r.recruitment_id, d.dept_name,
       g.designation, s.salary_id, s.basic_salary, s.house_rent, s.medical, s.mobile_bill,
       s.travel_allowance, {_GROSS} AS gross_salary
FROM {_EMP} e JOIN recruitment_info r ON e.employee_id = r.employee_id
JOIN departments d ON d.department_id = r.department_id
JOIN designations g ON g.designation_id = r.designation_id
JOIN {_SAL} s ON s.employee_id = e.employee_id
"""


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return R.staff_directory(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                             _t(spark, root, "departments"))


STAFF_DIRECTORY_SQL = f"""
SELECT e.employee_id, r.recruitment_id,
       e.first_name || ' ' || e.last_name || ', ' || e.email_address AS contact, d.dept_name
FROM {_EMP} e JOIN recruitment_info r ON e.employee_id = r.employee_id
JOIN departments d ON d.department_id = r.department_id
"""


def salary_details_report(spark: SparkSession, root: str) -> DataFrame:
    return R.salary_details_report(_t(spark, root, "employees"), _t(spark, root, "salary_sheet"),
                                   _t(spark, root, "recruitment_info"), _t(spark, root, "departments"))


SALARY_DETAILS_REPORT_SQL = """
SELECT DISTINCT e.employee_id, e.first_name, e.last_name, d.dept_name, s.basic_salary, s.house_rent,
       s.medical, s.mobile_bill
FROM employees e JOIN salary_sheet s ON e.employee_id = s.employee_id
JOIN recruitment_info r ON e.employee_id = r.employee_id
JOIN departments d ON r.department_id = d.department_id
"""


def employees_with_salaries(spark: SparkSession, root: str) -> DataFrame:
    return R.employees_with_salaries(_t(spark, root, "employees"), _t(spark, root, "salary_sheet"))


EMPLOYEES_WITH_SALARIES_SQL = f"""
SELECT e.*, s.salary_id, s.employee_id AS sal_employee_id, s.basic_salary, s.house_rent, s.medical,
       s.mobile_bill, s.travel_allowance
FROM {_EMP} e LEFT JOIN {_SAL} s ON e.employee_id = s.employee_id
"""


def salaries_with_employees(spark: SparkSession, root: str) -> DataFrame:
    return R.salaries_with_employees(_t(spark, root, "salary_sheet"), _t(spark, root, "employees"))


SALARIES_WITH_EMPLOYEES_SQL = f"""
SELECT s.salary_id, s.employee_id AS sal_employee_id, s.basic_salary, s.house_rent, s.medical,
       s.mobile_bill, s.travel_allowance, e.*
FROM {_SAL} s RIGHT JOIN {_EMP} e ON s.employee_id = e.employee_id
"""


def full_payroll_outer(spark: SparkSession, root: str) -> DataFrame:
    return R.full_payroll_outer(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                                _t(spark, root, "departments"), _t(spark, root, "designations"),
                                _t(spark, root, "salary_sheet"))


FULL_PAYROLL_OUTER_SQL = f"""
SELECT e.employee_id, e.first_name, e.joining_date, e.email_address, r.recruitment_id, d.dept_name,
       g.designation, s.salary_id, s.basic_salary, s.house_rent, s.medical, s.mobile_bill,
       s.travel_allowance
FROM {_EMP} e FULL JOIN recruitment_info r ON e.employee_id = r.employee_id
FULL JOIN departments d ON d.department_id = r.department_id
FULL JOIN designations g ON g.designation_id = r.designation_id
FULL JOIN {_SAL} s ON s.employee_id = e.employee_id
"""


def department_title_grid(spark: SparkSession, root: str) -> DataFrame:
    return R.department_title_grid(_t(spark, root, "departments"), _t(spark, root, "designations"))


DEPARTMENT_TITLE_GRID_SQL = """
SELECT d.department_id, d.dept_name, d.description AS dept_description, g.designation_id,
       g.designation, g.remarks
FROM departments d CROSS JOIN designations g
"""


def employees_with_peers(spark: SparkSession, root: str) -> DataFrame:
    return R.employees_with_peers(_t(spark, root, "employees"))


EMPLOYEES_WITH_PEERS_SQL = """
SELECT DISTINCT a.employee_id FROM employees a
WHERE EXISTS (SELECT 1 FROM employees b WHERE b.employee_id <> a.employee_id)
"""

# Place name used by the registered location lookup.
LOCATION_PLACE = "ASIA"


def locations_in_subquery(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    loc = _t(spark, root, "job_locations")
    if place is None:
        first = loc.orderBy("location_id").select("posting_location").first()
        place = first[0] if first else LOCATION_PLACE
    return R.locations_in_subquery(loc, place)


LOCATIONS_IN_SUBQUERY_SQL = """
SELECT * FROM job_locations
WHERE lower(rtrim(posting_location)) IN (
  SELECT lower(rtrim(posting_location)) FROM job_locations
  WHERE lower(rtrim(posting_location)) = lower(rtrim(
    (SELECT posting_location FROM job_locations ORDER BY location_id LIMIT 1))))
"""


def salary_cte_full_join(spark: SparkSession, root: str) -> DataFrame:
    return R.salary_cte_full_join(_t(spark, root, "salary_sheet"))


SALARY_CTE_FULL_JOIN_SQL = f"""
WITH s AS (SELECT * FROM {_SAL}),
c AS (SELECT employee_id, basic_salary, house_rent, medical, mobile_bill, travel_allowance
      FROM s WHERE house_rent < mobile_bill)
SELECT s.*, c.employee_id AS cte_employee_id, c.basic_salary AS cte_basic_salary,
       c.house_rent AS cte_house_rent, c.medical AS cte_medical, c.mobile_bill AS cte_mobile_bill,
       c.travel_allowance AS cte_travel_allowance
FROM s FULL JOIN c ON CAST(s.salary_id AS DECIMAL(24,4)) = CAST(c.basic_salary AS DECIMAL(24,4))
"""


def earliest_joiners(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return R.earliest_joiners(_t(spark, root, "employees"), _t(spark, root, "recruitment_info"),
                              _t(spark, root, "departments"), n)


EARLIEST_JOINERS_SQL = f"""
SELECT e.employee_id, e.first_name, e.joining_date, r.recruitment_id, d.dept_name
FROM {_EMP} e JOIN recruitment_info r ON e.employee_id = r.employee_id
JOIN departments d ON d.department_id = r.department_id
ORDER BY e.joining_date NULLS FIRST, e.employee_id, r.recruitment_id, e.first_name NULLS FIRST,
         e.last_name NULLS FIRST, e.present_address NULLS FIRST, e.permanent_address NULLS FIRST,
         e.mobile_no NULLS FIRST, e.email_address NULLS FIRST, e.emp_nid NULLS FIRST
LIMIT 2
"""


def employee_ids_union(spark: SparkSession, root: str) -> DataFrame:
    return R.employee_ids_union(_t(spark, root, "employees"), _t(spark, root, "salary_sheet"))


EMPLOYEE_IDS_UNION_SQL = "SELECT employee_id FROM employees UNION SELECT employee_id FROM salary_sheet"


def employees_without_salary(spark: SparkSession, root: str) -> DataFrame:
    return R.employees_without_salary(_t(spark, root, "employees"), _t(spark, root, "salary_sheet"))


EMPLOYEES_WITHOUT_SALARY_SQL = """
SELECT DISTINCT employee_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM salary_sheet s WHERE s.employee_id = e.employee_id)
"""


def unused_departments_and_titles(spark: SparkSession, root: str) -> DataFrame:
    return R.unused_departments_and_titles(_t(spark, root, "departments"),
                                           _t(spark, root, "designations"),
                                           _t(spark, root, "recruitment_info"))


UNUSED_DEPARTMENTS_AND_TITLES_SQL = """
SELECT 'department' AS kind, department_id AS id, dept_name AS name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM recruitment_info r WHERE r.department_id = d.department_id)
UNION ALL
SELECT 'designation', designation_id, designation FROM designations g
WHERE NOT EXISTS (SELECT 1 FROM recruitment_info r WHERE r.designation_id = g.designation_id)
"""

EMPLOYEE_INFO_VIEW = "employee_info"


def employee_info_view(spark: SparkSession, root: str, view_name: str = EMPLOYEE_INFO_VIEW) -> DataFrame:
    R.employee_info(_t(spark, root, "employees"), view_name)
    return spark.table(view_name)


EMPLOYEE_INFO_VIEW_SQL = f"""
SELECT employee_id, first_name, last_name, joining_date, present_address, permanent_address,
       mobile_no, email_address FROM {_EMP}
"""

POSTING_KEYS_VIEW = "posting_keys"


def posting_keys_view(spark: SparkSession, root: str, view_name: str = POSTING_KEYS_VIEW) -> DataFrame:
    R.posting_keys(_t(spark, root, "recruitment_info"), view_name)
    return spark.table(view_name)


POSTING_KEYS_VIEW_SQL = "SELECT employee_id, department_id, designation_id, location_id FROM recruitment_info"


def salary_history(spark: SparkSession, root: str, salary_id: int = 1) -> DataFrame:
    """Pay rows of one salary id, also offered as a SQL table function ``salary_history(id)``."""
    _t(spark, root, "salary_sheet").createOrReplaceTempView("_salary_sheet_rows")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION salary_history(sid BIGINT DEFAULT 1)
        RETURNS TABLE (salary_id BIGINT, employee_id BIGINT, basic_salary DECIMAL(19,4),
                       house_rent DECIMAL(19,4), medical DECIMAL(19,4),
                       mobile_bill DECIMAL(19,4), travel_allowance DECIMAL(19,4))
        RETURN SELECT DISTINCT * FROM _salary_sheet_rows WHERE salary_id = sid""")
    return spark.sql(f"SELECT * FROM salary_history({int(salary_id)})")


SALARY_HISTORY_SQL = f"SELECT * FROM {_SAL} WHERE salary_id = 1"

# Name prefix of the registered search.
SEARCH_PREFIX = "ba"


def search_name(spark: SparkSession, root: str, prefix: str = SEARCH_PREFIX) -> DataFrame:
    return R.search_name(_t(spark, root, "employees"), prefix)


SEARCH_NAME_SQL = f"""
SELECT first_name, last_name FROM {_EMP}
WHERE lower(first_name) LIKE 'ba%' ESCAPE '!' OR lower(last_name) LIKE 'ba%' ESCAPE '!'
"""

# The source system's example values: first name 'Hasan' or last name 'Mahmud'.
FIND_FIRST, FIND_LAST = "Hasan", "Mahmud"


def find_by_first_or_last_name(spark: SparkSession, root: str, first: str = FIND_FIRST,
                               last: str = FIND_LAST) -> DataFrame:
    return R.find_by_first_or_last_name(_t(spark, root, "employees"), first, last)


FIND_BY_FIRST_OR_LAST_NAME_SQL = f"""
SELECT * FROM {_EMP}
WHERE lower(rtrim(first_name)) = 'hasan' OR lower(rtrim(last_name)) = 'mahmud'
"""


def find_salary_by_employee_and_basic(spark: SparkSession, root: str, employee_id: int = 1001,
                                      basic: str = "20000.00") -> DataFrame:
    return R.find_salary_by_employee_and_basic(_t(spark, root, "salary_sheet"), employee_id, basic)


FIND_SALARY_BY_EMPLOYEE_AND_BASIC_SQL = f"""
SELECT * FROM {_SAL} WHERE employee_id = 1001 AND basic_salary = 20000.00
"""

ID_RANGE = (1001, 2000)


def employees_in_id_range(spark: SparkSession, root: str, lo: int = ID_RANGE[0],
                          hi: int = ID_RANGE[1]) -> DataFrame:
    return R.employees_in_id_range(_t(spark, root, "employees"), lo, hi)


EMPLOYEES_IN_ID_RANGE_SQL = f"SELECT * FROM {_EMP} WHERE employee_id BETWEEN 1001 AND 2000"

ID_LIST = [1001, 1002, 1002, None, 1500, 2500, 999999999]


def employees_in_id_list(spark: SparkSession, root: str, ids: list | None = None) -> DataFrame:
    return R.employees_in_id_list(_t(spark, root, "employees"), ID_LIST if ids is None else ids)


EMPLOYEES_IN_ID_LIST_SQL = """
SELECT DISTINCT employee_id FROM employees WHERE employee_id IN (1001, 1002, 1500, 2500, 999999999)
"""

# The source system's example list of places.
OUTSIDE_PLACES = ["Dhaka"]


def employees_outside_places(spark: SparkSession, root: str, places: list[str] | None = None) -> DataFrame:
    return R.employees_outside_places(_t(spark, root, "employees"),
                                      OUTSIDE_PLACES if places is None else places)


EMPLOYEES_OUTSIDE_PLACES_SQL = f"""
SELECT * FROM {_EMP}
WHERE permanent_address IS NOT NULL AND lower(rtrim(permanent_address)) NOT IN ('dhaka')
"""


def employees_by_mobile_prefix(spark: SparkSession, root: str, pattern: str = "01852%") -> DataFrame:
    return R.employees_by_mobile_prefix(_t(spark, root, "employees"), pattern)


EMPLOYEES_BY_MOBILE_PREFIX_SQL = f"SELECT * FROM {_EMP} WHERE rtrim(mobile_no) LIKE '01852%'"


def rent_below_mobile_bill(spark: SparkSession, root: str) -> DataFrame:
    return R.rent_below_mobile_bill(_t(spark, root, "salary_sheet"))


RENT_BELOW_MOBILE_BILL_SQL = f"SELECT * FROM {_SAL} WHERE house_rent < mobile_bill"


def basic_plus_rent_above(spark: SparkSession, root: str, min_pay: int = 10500) -> DataFrame:
    return R.basic_plus_rent_above(_t(spark, root, "salary_sheet"), min_pay)


BASIC_PLUS_RENT_ABOVE_SQL = f"SELECT * FROM {_SAL} WHERE basic_salary + house_rent > 10500"
