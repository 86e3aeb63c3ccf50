"""Validation jobs: rule checks, the validated load, cascades and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import integrity as I
from workforce.operators import quality as Q
from workforce.operators.intake import mend_contacts
from workforce.schemas import BUSINESS_TABLES, SCHEMAS
from workforce.session import new_output_root
from workforce.sources import load_tables, read_table, unique_by_key, write_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def check_mobile_numbers(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return I.check_mobile_numbers(_t(spark, root, "employees"), strict)


CHECK_MOBILE_NUMBERS_SQL = """
SELECT DISTINCT employee_id, mobile_no FROM employees
WHERE NOT regexp_full_match(rtrim(mobile_no), '01[0-9]{3} [0-9]{3} [0-9]{3}')
"""


def check_email_addresses(spark: SparkSession, root: str) -> DataFrame:
    return I.check_email_addresses(_t(spark, root, "employees"))


CHECK_EMAIL_ADDRESSES_SQL = """
SELECT DISTINCT employee_id, email_address FROM employees WHERE strpos(email_address, '@') = 0
"""


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_primary_keys(load_tables(spark, root, "employees", "departments", "designations",
                                            "job_locations"))


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k} AS row_key, count(*) AS row_count,
         count(DISTINCT ({", ".join(SCHEMAS[t].names)})) AS distinct_rows
       FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) >= 2"""
    for t, k in [("employees", "employee_id"), ("departments", "department_id"),
                 ("designations", "designation_id"), ("job_locations", "location_id")])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_foreign_keys(load_tables(spark, root, *BUSINESS_TABLES))


CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"""SELECT '{c}' AS child_table, {ck} AS row_key, '{col}' AS column_name, {col} AS missing_value
       FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"""
    for c, ck, col, p, pk in [
        ("recruitment_info", "recruitment_id", "employee_id", "employees", "employee_id"),
        ("recruitment_info", "recruitment_id", "department_id", "departments", "department_id"),
        ("recruitment_info", "recruitment_id", "designation_id", "designations", "designation_id"),
        ("recruitment_info", "recruitment_id", "location_id", "job_locations", "location_id"),
        ("salary_sheet", "salary_id", "employee_id", "employees", "employee_id")])


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return I.check_required_fields(load_tables(spark, root, *BUSINESS_TABLES))


_REQ = [("employees", "employee_id", c) for c in ["first_name", "last_name", "joining_date", "mobile_no"]] + [
    ("departments", "department_id", "dept_name"), ("designations", "designation_id", "designation"),
    ("job_locations", "location_id", "posting_location")] + [
    ("recruitment_info", "recruitment_id", c) for c in ["employee_id", "department_id", "designation_id",
                                                        "location_id"]] + [
    ("salary_sheet", "salary_id", "employee_id")]
CHECK_REQUIRED_FIELDS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, k, c in _REQ)


def check_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    return I.check_text_lengths(load_tables(spark, root, *BUSINESS_TABLES))


_LEN = [("employees", "employee_id", c, n) for c, n in [
    ("first_name", 20), ("last_name", 20), ("present_address", 60), ("permanent_address", 60),
    ("mobile_no", 15), ("email_address", 50), ("emp_nid", 30)]] + [
    ("departments", "department_id", "dept_name", 50), ("departments", "department_id", "description", 50),
    ("designations", "designation_id", "designation", 50), ("designations", "designation_id", "remarks", 50),
    ("job_locations", "location_id", "posting_location", 50),
    ("job_locations", "location_id", "description", 30),
    ("recruitment_info", "recruitment_id", "description", 30)]
CHECK_TEXT_LENGTHS_SQL = " UNION ".join(
    f"""SELECT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name,
         CAST(length(rtrim({c})) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c})) > {n}"""
    for t, k, c, n in _LEN)


def load_hr_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate and load the six tables; write accepted tables and the quarantine.

    Writes ``<out>/accepted/<table>.parquet`` and ``<out>/quarantine.parquet`` under a new folder
    and returns the quarantine read back.
    """
    tables = load_tables(spark, root, *BUSINESS_TABLES)
    accepted, quarantine = I.validate_tables(tables)
    out = out_root or new_output_root(spark, "load")
    for name, df in accepted.items():
        write_table(df, f"{out}/accepted/{name}.parquet")
    return write_table(quarantine, f"{out}/quarantine.parquet")


def accepted_tables(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The validated load as DataFrames, without writing."""
    return I.validate_tables(load_tables(spark, root, *BUSINESS_TABLES))


_Q_EMP = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT 'employees' AS table_name, employee_id AS row_key, 'duplicate_key' AS rule FROM e
  GROUP BY employee_id HAVING count(*) > 1
UNION SELECT 'employees', employee_id, 'not_null' FROM e
  WHERE first_name IS NULL OR last_name IS NULL OR joining_date IS NULL OR mobile_no IS NULL
UNION SELECT 'employees', employee_id, 'length' FROM e
  WHERE length(rtrim(first_name)) > 20 OR length(rtrim(last_name)) > 20 OR length(rtrim(present_address)) > 60
     OR length(rtrim(permanent_address)) > 60 OR length(rtrim(email_address)) > 50 OR length(rtrim(emp_nid)) > 30
UNION SELECT 'employees', employee_id, 'mobile' FROM e
  WHERE NOT regexp_full_match(rtrim(mobile_no), '01[0-9]{3} [0-9]{3} [0-9]{3}')
UNION SELECT 'employees', employee_id, 'email' FROM e WHERE strpos(email_address, '@') = 0
"""


def _q_simple(t: str, k: str, required: list[str], widths: list[tuple[str, int]]) -> str:
    parts = [f"SELECT '{t}' AS table_name, {k} AS row_key, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1"]
    if required:
        parts.append(f"SELECT '{t}', {k}, 'not_null' FROM {t} WHERE " + " OR ".join(f"{c} IS NULL" for c in required))
    if widths:
        parts.append(f"SELECT '{t}', {k}, 'length' FROM {t} WHERE " +
                     " OR ".join(f"length(rtrim({c})) > {n}" for c, n in widths))
    return " UNION ".join(parts)


_Q_PARENTS = " UNION ".join([
    _Q_EMP,
    _q_simple("departments", "department_id", ["dept_name"], [("dept_name", 50), ("description", 50)]),
    _q_simple("designations", "designation_id", ["designation"], [("designation", 50), ("remarks", 50)]),
    _q_simple("job_locations", "location_id", ["posting_location"], [("posting_location", 50), ("description", 30)]),
])

LOAD_HR_TABLES_SQL = f"""
WITH pq AS ({_Q_PARENTS}),
ok_emp AS (SELECT employee_id FROM employees WHERE employee_id NOT IN (SELECT row_key FROM pq WHERE table_name = 'employees')),
ok_dept AS (SELECT department_id FROM departments WHERE department_id NOT IN (SELECT row_key FROM pq WHERE table_name = 'departments')),
ok_desig AS (SELECT designation_id FROM designations WHERE designation_id NOT IN (SELECT row_key FROM pq WHERE table_name = 'designations')),
ok_loc AS (SELECT location_id FROM job_locations WHERE location_id NOT IN (SELECT row_key FROM pq WHERE table_name = 'job_locations'))
SELECT * FROM pq
UNION {_q_simple("recruitment_info", "recruitment_id", ["employee_id", "department_id", "designation_id", "location_id"], [("description", 30)])}
UNION SELECT 'recruitment_info', recruitment_id, 'foreign_key' FROM recruitment_info
  WHERE (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM ok_emp))
     OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM ok_dept))
     OR (designation_id IS NOT NULL AND designation_id NOT IN (SELECT designation_id FROM ok_desig))
     OR (location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM ok_loc))
UNION {_q_simple("salary_sheet", "salary_id", [], [])}
UNION SELECT 'salary_sheet', salary_id, 'foreign_key' FROM salary_sheet
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM ok_emp)
"""


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root, *BUSINESS_TABLES)
    _, quarantine = I.validate_tables(tables)
    return I.data_quality_summary(quarantine, tables)


DATA_QUALITY_SUMMARY_SQL = f"""
WITH q AS ({LOAD_HR_TABLES_SQL}),
sizes AS (
  SELECT 'employees' AS table_name, count(DISTINCT employee_id) AS n FROM employees
  UNION ALL SELECT 'departments', count(DISTINCT department_id) FROM departments
  UNION ALL SELECT 'designations', count(DISTINCT designation_id) FROM designations
  UNION ALL SELECT 'job_locations', count(DISTINCT location_id) FROM job_locations
  UNION ALL SELECT 'recruitment_info', count(DISTINCT recruitment_id) FROM recruitment_info
  UNION ALL SELECT 'salary_sheet', count(DISTINCT salary_id) FROM salary_sheet)
SELECT q.table_name, q.rule, count(DISTINCT q.row_key) AS bad_rows,
       CAST(count(DISTINCT q.row_key) AS DOUBLE) / max(s.n) AS share
FROM q JOIN sizes s ON s.table_name = q.table_name GROUP BY q.table_name, q.rule
"""


def _ids_divisible_by(emp: DataFrame, n: int) -> DataFrame:
    return emp.select("employee_id").where(F.col("employee_id") % n == 0).distinct()


def cascade_delete_salaries(spark: SparkSession, root: str, ids: list[int] | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Delete staff ids (default: every id divisible by 10) and their pay rows; write both tables."""
    emp, sal = _t(spark, root, "employees"), _t(spark, root, "salary_sheet")
    gone = (_ids_divisible_by(emp, 10) if ids is None
            else spark.createDataFrame([(int(i),) for i in ids], "employee_id long"))
    kept_emp, kept_sal = I.cascade_delete(emp, unique_by_key(sal, "salary_id"), gone)
    out = out_root or new_output_root(spark, "cascade-delete")
    write_table(kept_emp, f"{out}/employees.parquet")
    return write_table(kept_sal, f"{out}/salary_sheet.parquet")


CASCADE_DELETE_SALARIES_SQL = """
SELECT DISTINCT * FROM salary_sheet
WHERE employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id % 10 = 0)
"""


def restrict_posted_deletes(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    emp, rec = _t(spark, root, "employees"), _t(spark, root, "recruitment_info")
    req = (_ids_divisible_by(emp, 10) if ids is None
           else spark.createDataFrame([(int(i),) for i in ids], "employee_id long"))
    return I.restrict_deletes(req, emp, rec)


RESTRICT_POSTED_DELETES_SQL = """
SELECT DISTINCT employee_id,
       CASE WHEN employee_id IN (SELECT employee_id FROM recruitment_info WHERE employee_id IS NOT NULL)
            THEN 'blocked' ELSE 'allowed' END AS outcome
FROM employees WHERE employee_id % 10 = 0
"""

# Default key change: designations 30 -> 31 and 60 -> 61.
DEFAULT_KEY_MAP = [("designations", 30, 31), ("designations", 60, 61)]


def cascade_key_remap(spark: SparkSession, root: str, key_map: list[tuple[str, int, int]] | None = None,
                      out_root: str | None = None) -> DataFrame:
    parents = load_tables(spark, root, "departments", "designations", "job_locations")
    new_parents, postings = I.cascade_key_update(parents, _t(spark, root, "recruitment_info"),
                                                 DEFAULT_KEY_MAP if key_map is None else key_map)
    out = out_root or new_output_root(spark, "key-remap")
    for name, df in new_parents.items():
        write_table(df, f"{out}/{name}.parquet")
    return write_table(postings, f"{out}/recruitment_info.parquet")


CASCADE_KEY_REMAP_SQL = """
SELECT recruitment_id, employee_id, department_id,
       CASE designation_id WHEN 30 THEN 31 WHEN 60 THEN 61 ELSE designation_id END AS designation_id,
       location_id, description
FROM recruitment_info
"""


def duplicate_person_groups(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_person_groups(_t(spark, root, "employees"))


DUPLICATE_PERSON_GROUPS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT DISTINCT employee_id, key FROM (
    SELECT employee_id, 'm:' || m AS key FROM (
      SELECT employee_id, CASE WHEN starts_with(d, '880') THEN substr(d, 4) ELSE d END AS m
      FROM (SELECT employee_id, regexp_replace(mobile_no, '[^0-9]', '', 'g') AS d FROM employees))
    WHERE length(m) >= 11
    UNION ALL
    SELECT employee_id, 'n:' || n FROM (SELECT employee_id, regexp_replace(emp_nid, '[^0-9]', '', 'g') AS n FROM employees)
    WHERE length(n) >= 10
    UNION ALL
    SELECT employee_id, 'e:' || lower(trim(email_address)) FROM employees WHERE strpos(email_address, '@') > 0)),
edges AS (SELECT DISTINCT a.employee_id AS x, b.employee_id AS y FROM k a JOIN k b ON a.key = b.key),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
comp AS (SELECT x AS employee_id, min(y) AS group_id FROM reach GROUP BY x)
SELECT employee_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
QUALIFY count(*) OVER (PARTITION BY group_id) >= 2
"""


def shared_mobile_numbers(spark: SparkSession, root: str) -> DataFrame:
    return Q.shared_mobile_numbers(_t(spark, root, "employees"))


SHARED_MOBILE_NUMBERS_SQL = """
SELECT rtrim(mobile_no) AS mobile_no, count(DISTINCT employee_id) AS holders, min(employee_id) AS first_holder
FROM employees GROUP BY rtrim(mobile_no) HAVING count(DISTINCT employee_id) >= 2
"""


def repeated_change_requests(spark: SparkSession, root: str) -> DataFrame:
    return Q.repeated_change_requests(_t(spark, root, "employee_changes"))


REPEATED_CHANGE_REQUESTS_SQL = """
SELECT change_id, count(*) AS copies,
       count(DISTINCT (change_ts, table_name, op, employee_id, first_name, last_name, joining_date_text,
                       present_address, permanent_address, mobile_no, email_address, emp_nid)) AS differing
FROM employee_changes GROUP BY change_id HAVING count(*) >= 2
"""


def readmit_rejected_staff(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Mend contact details, load again, and return the staff who are accepted only now.

    Writes the accepted tables, now with these staff and their postings and pay rows, and the rows that
    stay rejected with their rules.
    """
    tables = load_tables(spark, root, *BUSINESS_TABLES)
    before, _ = I.validate_tables(tables, only=["employees"])
    after, quarantine = I.validate_tables(tables | {"employees": mend_contacts(tables["employees"])})
    out = out_root or new_output_root(spark, "readmission")
    accepted = {name: write_table(df, f"{out}/accepted/{name}.parquet") for name, df in after.items()}
    write_table(quarantine, f"{out}/quarantine.parquet")
    back = accepted["employees"].join(before["employees"].select("employee_id"), "employee_id", "left_anti")
    return write_table(back.select(accepted["employees"].columns), f"{out}/readmitted.parquet")


_ACCEPTED_STAFF = f"SELECT DISTINCT * FROM employees WHERE employee_id NOT IN (SELECT row_key FROM ({LOAD_HR_TABLES_SQL}) WHERE table_name = 'employees')"
_DIGITS = "regexp_replace(regexp_replace(mobile_no, '[^0-9]', '', 'g'), '^880', '')"
READMIT_REJECTED_STAFF_SQL = f"""
SELECT * FROM (
  WITH employees AS (SELECT * REPLACE (
    CASE WHEN regexp_full_match({_DIGITS}, '01[0-9]{{9}}')
         THEN regexp_replace({_DIGITS}, '^(.....)(...)(...)$', '\\1 \\2 \\3') ELSE mobile_no END AS mobile_no,
    CASE WHEN strpos(email_address, '@') = 0 THEN regexp_replace(email_address, ' at ', '@') ELSE email_address END AS email_address)
    FROM main.employees)
  {_ACCEPTED_STAFF})
WHERE employee_id NOT IN (SELECT employee_id FROM ({_ACCEPTED_STAFF}))
"""
