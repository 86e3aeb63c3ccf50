"""Column jobs: labels, due amounts, rounding, arithmetic, casts, date text and draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import columns as C
from workforce.sources import read_table

_EMP = "(SELECT DISTINCT * FROM employees)"
_SAL = "(SELECT DISTINCT * FROM salary_sheet)"
_CHG = "(SELECT DISTINCT * FROM employee_changes)"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def first_name_case_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.first_name_case_labels(_t(spark, root, "employees"))


FIRST_NAME_CASE_LABELS_SQL = f"""
SELECT employee_id, first_name,
       CASE lower(rtrim(first_name)) WHEN 'hasan' THEN 'RIGHT' WHEN 'khalil' THEN 'BAD' ELSE 'Bad' END AS label
FROM {_EMP}
"""


def salary_due_iif(spark: SparkSession, root: str) -> DataFrame:
    return C.salary_due_iif(_t(spark, root, "salary_sheet"))


SALARY_DUE_IIF_SQL = f"""
SELECT salary_id, employee_id, basic_salary, house_rent,
       CAST(CASE WHEN employee_id <= 1001 THEN 20000.00 ELSE 1500.00 END AS DECIMAL(7,2)) AS due
FROM {_SAL}
"""


def salary_due_choose(spark: SparkSession, root: str) -> DataFrame:
    return C.salary_due_choose(_t(spark, root, "salary_sheet"))


SALARY_DUE_CHOOSE_SQL = f"""
SELECT salary_id, employee_id, basic_salary, house_rent,
       CAST(CASE WHEN employee_id <= 1001 THEN 20000.00 ELSE 1500.00 END AS DECIMAL(7,2)) AS due
FROM {_SAL} WHERE basic_salary + house_rent > 10500
"""


def basic_salary_isnull(spark: SparkSession, root: str) -> DataFrame:
    return C.basic_salary_isnull(_t(spark, root, "salary_sheet"))


BASIC_SALARY_ISNULL_SQL = f"""
SELECT salary_id, employee_id, basic_salary, house_rent,
       CAST(coalesce(basic_salary, 0) AS DECIMAL(19,4)) AS basic_or_fallback
FROM {_SAL}
"""


def basic_salary_coalesce(spark: SparkSession, root: str) -> DataFrame:
    return C.basic_salary_coalesce(_t(spark, root, "salary_sheet"))


BASIC_SALARY_COALESCE_SQL = f"""
SELECT salary_id, employee_id, basic_salary, house_rent,
       CAST(coalesce(basic_salary, house_rent, 0) AS DECIMAL(19,4)) AS first_value
FROM {_SAL}
"""


def rounded_pay_amounts(spark: SparkSession, root: str) -> DataFrame:
    return C.rounded_pay_amounts(_t(spark, root, "salary_sheet"))


ROUNDED_PAY_AMOUNTS_SQL = f"""
SELECT salary_id, travel_allowance AS amount,
       CAST(ceil(travel_allowance) AS DECIMAL(19,4)) AS ceiling_value,
       CAST(floor(travel_allowance) AS DECIMAL(19,4)) AS floor_value,
       CAST(sign(travel_allowance) * floor(abs(travel_allowance) * 10 + 0.5) / 10 AS DECIMAL(19,4)) AS round_value,
       CAST(abs(travel_allowance) AS DECIMAL(19,4)) AS abs_value
FROM {_SAL}
"""


def pay_arithmetic(spark: SparkSession, root: str, b: int = 3) -> DataFrame:
    return C.pay_arithmetic(_t(spark, root, "salary_sheet"), b)


PAY_ARITHMETIC_SQL = f"""
WITH x AS (SELECT salary_id, CAST(trunc(travel_allowance) AS BIGINT) AS a FROM {_SAL})
SELECT salary_id, a, a + 3 AS sum, a - 3 AS difference, a * 3 AS product,
       CAST(trunc(a / 3) AS BIGINT) AS quotient, a - 3 * CAST(trunc(a / 3) AS BIGINT) AS remainder
FROM x
"""

# Seed of the source system's random-number example, RAND(-56.65), taken as an integer.
DRAW_SEED = -56


def seeded_employee_draw(spark: SparkSession, root: str, seed: int = DRAW_SEED) -> DataFrame:
    return C.seeded_employee_draw(_t(spark, root, "employees"), seed)


SEEDED_EMPLOYEE_DRAW_SQL = """
SELECT employee_id,
       CAST(('0x' || substr(md5('-56:' || CAST(employee_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS draw
FROM (SELECT DISTINCT employee_id FROM employees)
"""


def nid_numeric_flags(spark: SparkSession, root: str) -> DataFrame:
    return C.nid_numeric_flags(_t(spark, root, "employees"))


NID_NUMERIC_FLAGS_SQL = r"""
SELECT DISTINCT employee_id, emp_nid,
       CASE WHEN regexp_full_match(trim(emp_nid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 1 ELSE 0 END AS is_numeric
FROM employees
"""


def cast_pay_values(spark: SparkSession, root: str) -> DataFrame:
    return C.cast_pay_values(_t(spark, root, "salary_sheet"))


CAST_PAY_VALUES_SQL = f"""
SELECT salary_id, CAST(salary_id AS VARCHAR) AS salary_id_text, basic_salary,
       CAST(sign(basic_salary) * floor(abs(basic_salary) + 0.5) AS BIGINT) AS basic_whole
FROM {_SAL}
"""


def change_time_text(spark: SparkSession, root: str) -> DataFrame:
    return C.change_time_text(_t(spark, root, "employee_changes"))


CHANGE_TIME_TEXT_SQL = f"""
SELECT change_id, change_ts,
       strftime(change_ts, '%b') || ' ' || lpad(CAST(day(change_ts) AS VARCHAR), 2, ' ') || ' ' ||
       strftime(change_ts, '%Y') || ' ' ||
       lpad(CAST(CASE WHEN hour(change_ts) % 12 = 0 THEN 12 ELSE hour(change_ts) % 12 END AS VARCHAR), 2, ' ') ||
       ':' || strftime(change_ts, '%M') || strftime(change_ts, '%p') AS ts_text
FROM {_CHG}
"""


def formatted_joining_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.formatted_joining_dates(_t(spark, root, "employees"))


FORMATTED_JOINING_DATES_SQL = f"""
SELECT employee_id, joining_date, strftime(joining_date, '%m/%d/%y') AS style1,
       strftime(joining_date, '%y.%m.%d') AS style2, strftime(joining_date, '%d/%m/%y') AS style3,
       strftime(joining_date, '%d.%m.%y') AS style4, strftime(joining_date, '%d-%m-%y') AS style5,
       strftime(joining_date, '%d %b %y') AS style6
FROM {_EMP}
"""


def change_date_flags(spark: SparkSession, root: str) -> DataFrame:
    return C.change_date_flags(_t(spark, root, "employee_changes"))


CHANGE_DATE_FLAGS_SQL = f"""
WITH c AS (SELECT change_id, joining_date_text, trim(joining_date_text) AS t FROM {_CHG}),
p AS (SELECT change_id, joining_date_text,
        CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN
               TRY_CAST(split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' ||
                        lpad(split_part(t, '/', 2), 2, '0') AS DATE)
             WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(t AS DATE) END AS d
      FROM c)
SELECT change_id, joining_date_text, CASE WHEN d IS NULL THEN 0 ELSE 1 END AS is_date, d AS parsed_date FROM p
"""


def joining_month_parts(spark: SparkSession, root: str) -> DataFrame:
    return C.joining_month_parts(_t(spark, root, "employees"))


JOINING_MONTH_PARTS_SQL = f"""
SELECT employee_id, joining_date, CAST(month(joining_date) AS INTEGER) AS month_number,
       monthname(joining_date) AS month_name
FROM {_EMP}
"""


def stamp_load_times(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                     zone: str = "UTC") -> DataFrame:
    return C.stamp_load_times(_t(spark, root, "employees"), as_of, zone)


def text_before_marker(spark: SparkSession, root: str, column: str = "email_address",
                       marker: str = "@") -> DataFrame:
    return C.text_before_marker(_t(spark, root, "employees"), column, marker)


TEXT_BEFORE_MARKER_SQL = """
SELECT DISTINCT employee_id, email_address AS value,
       CASE WHEN strpos(lower(email_address), '@') > 0
            THEN substr(email_address, 1, strpos(lower(email_address), '@') - 1) END AS before
FROM employees
"""
