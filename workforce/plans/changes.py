"""Change-request jobs: validation, inserts, updates, deletes, guarded statements, the full
application of the change log with its audit trail and history, and the nightly refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import changes as X
from workforce.operators import integrity as I
from workforce.operators.reports import payroll_roster
from workforce.operators.staff_buckets import apply_to_buckets, lay_out_staff
from workforce.schemas import BUSINESS_TABLES, EMPLOYEE_COLUMNS
from workforce.session import checkpoint_location, new_output_root
from workforce.sources import load_tables, read_table, unique_by_key, write_table
from workforce.sources.tables import materialize


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def largest_employee_id(emp: DataFrame) -> int:
    value = emp.agg(F.max("employee_id")).first()[0]
    return int(value) if value is not None else 1000


def default_as_of(changes: DataFrame) -> dt.datetime:
    """Default run time of an audit: the time of the latest request in the log, so reruns agree."""
    value = changes.agg(F.max("change_ts")).first()[0]
    return value or dt.datetime(1970, 1, 1)


# --- SQL building blocks (DuckDB) ------------------------------------------------------------

_REQS = "(SELECT DISTINCT * FROM employee_changes)"
_KEYED = f"(SELECT *, lower(rtrim(table_name)) AS tk, lower(rtrim(op)) AS ok FROM {_REQS})"
_PARSED = """CASE WHEN regexp_full_match(trim(joining_date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
    TRY_CAST(split_part(trim(joining_date_text), '/', 3) || '-' || lpad(split_part(trim(joining_date_text), '/', 1), 2, '0')
             || '-' || lpad(split_part(trim(joining_date_text), '/', 2), 2, '0') AS DATE)
  WHEN regexp_full_match(trim(joining_date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(joining_date_text) AS DATE) END"""
_BAD_MOBILE = "coalesce(NOT regexp_full_match(rtrim(mobile_no), '01[0-9]{3} [0-9]{3} [0-9]{3}'), false)"


def _len(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c})) > {n}, false)"


def _bad_mobile(p: str = "") -> str:
    return f"coalesce(NOT regexp_full_match(rtrim({p}mobile_no), '01[0-9]{{3}} [0-9]{{3}} [0-9]{{3}}'), false)"


def _insert_fault(view: bool) -> str:
    lens = [_len("first_name", 20), _len("last_name", 20), _len("present_address", 60),
            _len("permanent_address", 60), _len("email_address", 50)]
    if not view:
        lens.append(_len("emp_nid", 30))
    return ("(first_name IS NULL OR last_name IS NULL OR joining_date_text IS NULL OR mobile_no IS NULL"
            f" OR {_PARSED} IS NULL OR " + " OR ".join(lens) +
            f" OR {_BAD_MOBILE} OR coalesce(strpos(email_address, '@') = 0, false))")


def _update_fault(view: bool, p: str = "") -> str:
    if view:
        return f"({p}mobile_no IS NULL OR {_bad_mobile(p)})"
    return (f"({p}first_name IS NULL OR {p}last_name IS NULL OR {p}mobile_no IS NULL OR {_len(p + 'first_name', 20)}"
            f" OR {_len(p + 'last_name', 20)} OR {_len(p + 'emp_nid', 30)} OR {_bad_mobile(p)})")


def _accepted_employees_sql() -> str:
    from workforce.plans.integrity import LOAD_HR_TABLES_SQL
    return f"""(SELECT DISTINCT * FROM employees WHERE employee_id NOT IN
      (SELECT row_key FROM ({LOAD_HR_TABLES_SQL}) WHERE table_name = 'employees'))"""


def changes_sql(view: bool = False) -> str:
    """CTEs stating the change log's effect in SQL (births, deaths, applied updates, final state)."""
    fields = ["mobile_no"] if view else ["first_name", "last_name", "mobile_no", "emp_nid"]
    nid = "CAST(NULL AS VARCHAR)" if view else "emp_nid"
    final = ", ".join(
        f"CASE WHEN u.change_id IS NOT NULL THEN u.{c} ELSE b.{c} END AS {c}" if c in fields else f"b.{c}"
        for c in EMPLOYEE_COLUMNS)
    return f"""
start_rows AS {_accepted_employees_sql()},
acting AS (SELECT * FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok IN ('insert', 'update', 'delete')),
ins AS (SELECT change_id, CAST((SELECT max(employee_id) FROM employees) + row_number() OVER (ORDER BY change_id) AS BIGINT) AS employee_id,
               first_name, last_name, {_PARSED} AS joining_date, present_address, permanent_address,
               mobile_no, email_address, {nid} AS emp_nid
        FROM acting WHERE ok = 'insert' AND NOT {_insert_fault(view)}),
births AS (SELECT *, CAST(NULL AS BIGINT) AS birth FROM start_rows
           UNION ALL SELECT {", ".join(EMPLOYEE_COLUMNS)}, change_id FROM ins),
posted AS (SELECT DISTINCT employee_id FROM recruitment_info WHERE employee_id IS NOT NULL),
live AS (SELECT a.change_id, a.employee_id, a.ok, {", ".join("a." + c for c in fields)}
         FROM acting a JOIN births b ON a.employee_id = b.employee_id
         WHERE (b.birth IS NULL OR a.change_id > b.birth)
           AND (a.ok = 'delete' OR (a.ok = 'update' AND NOT {_update_fault(view, "a.")}))),
deaths AS (SELECT employee_id, min(change_id) AS death FROM live
           WHERE ok = 'delete' AND employee_id NOT IN (SELECT employee_id FROM posted) GROUP BY employee_id),
applied AS (SELECT l.* FROM live l LEFT JOIN deaths d ON l.employee_id = d.employee_id
            WHERE l.ok = 'update' AND (d.death IS NULL OR l.change_id < d.death)),
lastu AS (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1),
state AS (SELECT {final}, b.birth FROM births b LEFT JOIN lastu u ON u.employee_id = b.employee_id)
"""


def _final_employees_sql(view: bool) -> str:
    return (f"WITH {changes_sql(view)} SELECT {', '.join(EMPLOYEE_COLUMNS)} FROM state "
            "WHERE employee_id NOT IN (SELECT employee_id FROM deaths)")


# --- jobs ------------------------------------------------------------------------------------

def change_request_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Judge each request on its own; write the quarantine and the valid requests."""
    changes = _t(spark, root, "employee_changes")
    out = out_root or new_output_root(spark, "request-check")
    reasons = write_table(X.request_reasons(changes), f"{out}/quarantine.parquet")
    bad = reasons.select("change_id").distinct()
    write_table(unique_by_key(changes.join(bad, "change_id", "left_anti"), "change_id"),
                f"{out}/valid_requests.parquet")
    return reasons


CHANGE_REQUEST_QUARANTINE_SQL = f"""
WITH r AS {_KEYED}
SELECT change_id, 'target' AS reason FROM r WHERE tk IS NULL OR tk <> 'hrm.employees'
UNION SELECT change_id, 'operation' FROM r WHERE ok IS NULL OR ok NOT IN ('insert', 'update', 'delete', 'select')
UNION SELECT change_id, 'missing_id' FROM r WHERE ok IN ('update', 'delete', 'select') AND employee_id IS NULL
UNION SELECT change_id, 'not_null' FROM r WHERE (ok = 'insert' AND (first_name IS NULL OR last_name IS NULL
      OR joining_date_text IS NULL OR mobile_no IS NULL))
   OR (ok = 'update' AND (first_name IS NULL OR last_name IS NULL OR mobile_no IS NULL))
UNION SELECT change_id, 'date' FROM r WHERE ok = 'insert' AND joining_date_text IS NOT NULL AND {_PARSED} IS NULL
UNION SELECT change_id, 'length' FROM r WHERE (ok = 'insert' AND ({_len('first_name', 20)} OR {_len('last_name', 20)}
      OR {_len('present_address', 60)} OR {_len('permanent_address', 60)} OR {_len('email_address', 50)}
      OR {_len('emp_nid', 30)}))
   OR (ok = 'update' AND ({_len('first_name', 20)} OR {_len('last_name', 20)} OR {_len('emp_nid', 30)}))
UNION SELECT change_id, 'mobile' FROM r WHERE ok IN ('insert', 'update') AND {_BAD_MOBILE}
UNION SELECT change_id, 'email' FROM r WHERE ok = 'insert' AND strpos(email_address, '@') = 0
"""


def assign_employee_ids(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    emp = _t(spark, root, "employees")
    last = largest_employee_id(emp) if last_id is None else last_id
    return X.assign_insert_ids(_t(spark, root, "employee_changes"), last)


ASSIGN_EMPLOYEE_IDS_SQL = f"""
SELECT change_id, CAST((SELECT max(employee_id) FROM employees) + row_number() OVER (ORDER BY change_id) AS BIGINT) AS employee_id
FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok = 'insert'
"""


def insert_employees(spark: SparkSession, root: str, last_id: int | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Insert requests under new ids; append them to a copy of employees, write refusals."""
    emp = _t(spark, root, "employees")
    last = largest_employee_id(emp) if last_id is None else last_id
    rows, refused = X.accepted_inserts(_t(spark, root, "employee_changes"))
    inserted = X.number_inserts(rows, last)
    out = out_root or new_output_root(spark, "insert")
    inserted = write_table(inserted, f"{out}/inserted.parquet")
    write_table(emp.unionByName(inserted.select(*EMPLOYEE_COLUMNS)), f"{out}/employees.parquet")
    write_table(refused, f"{out}/refused.parquet")
    _write_last_id(spark, out, last + inserted.count())
    return inserted


def _write_last_id(spark: SparkSession, out: str, last_id: int) -> None:
    """Record the last id a run used, for the next run's numbering to continue from."""
    spark.createDataFrame([(int(last_id),)], "last_id long").write.parquet(f"{out}/last_id.parquet")


def read_last_id(spark: SparkSession, out: str) -> int:
    return int(spark.read.parquet(f"{out}/last_id.parquet").first()["last_id"])


INSERT_EMPLOYEES_SQL = f"""
WITH acting AS (SELECT * FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok = 'insert')
SELECT change_id, CAST((SELECT max(employee_id) FROM employees) + row_number() OVER (ORDER BY change_id) AS BIGINT) AS employee_id,
       first_name, last_name, {_PARSED} AS joining_date, present_address, permanent_address, mobile_no,
       email_address, emp_nid
FROM acting WHERE NOT {_insert_fault(False)}
"""


def insert_with_ids(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    emp = _t(spark, root, "employees")
    inserted, refused = X.insert_with_ids(emp, _t(spark, root, "employee_changes"))
    out = out_root or new_output_root(spark, "insert-with-ids")
    inserted = write_table(inserted, f"{out}/inserted.parquet")
    write_table(emp.unionByName(inserted.select(*EMPLOYEE_COLUMNS)), f"{out}/employees.parquet")
    write_table(refused, f"{out}/refused.parquet")
    return inserted


INSERT_WITH_IDS_SQL = f"""
WITH c AS (SELECT * FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok = 'insert' AND employee_id > 0
             AND NOT {_insert_fault(False)} AND employee_id NOT IN (SELECT employee_id FROM employees))
SELECT change_id, employee_id, first_name, last_name, {_PARSED} AS joining_date, present_address,
       permanent_address, mobile_no, email_address, emp_nid
FROM c QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id) = 1
"""


def update_employees(spark: SparkSession, root: str) -> DataFrame:
    return X.update_employees(_t(spark, root, "employees"), _t(spark, root, "employee_changes"))


UPDATE_EMPLOYEES_SQL = f"""
WITH q AS ({CHANGE_REQUEST_QUARANTINE_SQL}),
u AS (SELECT * FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok = 'update' AND employee_id IS NOT NULL
        AND change_id NOT IN (SELECT change_id FROM q)
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1)
SELECT e.employee_id, CASE WHEN u.change_id IS NULL THEN e.first_name ELSE u.first_name END AS first_name,
       CASE WHEN u.change_id IS NULL THEN e.last_name ELSE u.last_name END AS last_name, e.joining_date,
       e.present_address, e.permanent_address,
       CASE WHEN u.change_id IS NULL THEN e.mobile_no ELSE u.mobile_no END AS mobile_no, e.email_address,
       CASE WHEN u.change_id IS NULL THEN e.emp_nid ELSE u.emp_nid END AS emp_nid
FROM (SELECT DISTINCT * FROM employees) e LEFT JOIN u ON u.employee_id = e.employee_id
"""


def delete_employees(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Delete requested, existing, unposted staff; write pay rows, blocked deletes and audit rows."""
    emp, rec = _t(spark, root, "employees"), _t(spark, root, "recruitment_info")
    sal, changes = _t(spark, root, "salary_sheet"), _t(spark, root, "employee_changes")
    requests = X.delete_requests(changes)
    # Written out, so that the join below can split an id that very many requests name.
    outcome = materialize(I.restrict_deletes(requests, emp, rec), "delete-outcomes")
    deleted = outcome.where(F.col("outcome") == "allowed").select("employee_id")
    kept_emp, kept_sal = I.cascade_delete(emp.distinct(), unique_by_key(sal, "salary_id"), deleted)
    out = out_root or new_output_root(spark, "delete")
    result = write_table(kept_emp, f"{out}/employees.parquet")
    write_table(kept_sal, f"{out}/salary_sheet.parquet")
    every = X.acting_requests(changes.select("change_id", "table_name", "op", "employee_id"), ("delete",))
    write_table(every.join(outcome.where(F.col("outcome") == "blocked"), "employee_id")
                .select("change_id", "employee_id", F.lit("posted").alias("reason")),
                f"{out}/blocked.parquet")
    when = as_of or default_as_of(changes)
    audit = (emp.distinct().join(deleted, "employee_id").join(requests, "employee_id")
             .select("change_id", *EMPLOYEE_COLUMNS, F.lit(X.AUDIT_DELETE).alias("audit_action")))
    write_table(X.stamp_audit(audit, when), f"{out}/employee_audit.parquet")
    return result


DELETE_EMPLOYEES_SQL = f"""
WITH d AS (SELECT DISTINCT employee_id FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok = 'delete' AND employee_id IS NOT NULL),
gone AS (SELECT employee_id FROM d WHERE employee_id IN (SELECT employee_id FROM employees)
         AND employee_id NOT IN (SELECT employee_id FROM recruitment_info WHERE employee_id IS NOT NULL))
SELECT * FROM (SELECT DISTINCT * FROM employees) WHERE employee_id NOT IN (SELECT employee_id FROM gone)
"""


def guard_bulk_changes(spark: SparkSession, root: str, span_minutes: int = 10, max_rows: int = 1,
                       out_root: str | None = None) -> DataFrame:
    """Decide per request; write the refused ones with their statement and the allowed requests
    (as stored) for ``run_employee_changes(..., changes=...)`` to apply."""
    changes = _t(spark, root, "employee_changes")
    decided = X.guard_bulk_changes(changes, span_minutes * 60, max_rows)
    out = out_root or new_output_root(spark, "guard")
    decided = write_table(decided, f"{out}/decisions.parquet")
    write_table(decided.where(F.col("decision") == "refused"), f"{out}/refused.parquet")
    allowed = decided.where(F.col("decision") == "allowed").select("change_id")
    write_table(unique_by_key(changes.join(allowed, "change_id", "left_semi"), "change_id"),
                f"{out}/allowed_requests.parquet")
    return decided


GUARD_BULK_CHANGES_SQL = f"""
WITH r AS (SELECT change_id, time_bucket(INTERVAL 10 MINUTE, change_ts, CAST(change_ts AS DATE)::TIMESTAMP) AS statement_start
           FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok IN ('insert', 'update', 'delete'))
SELECT change_id, statement_start,
       CASE WHEN count(*) OVER (PARTITION BY statement_start) > 1 THEN 'refused' ELSE 'allowed' END AS decision
FROM r
"""


def apply_insert_defaults(spark: SparkSession, root: str) -> DataFrame:
    return X.insert_defaults(_t(spark, root, "employee_changes"))


APPLY_INSERT_DEFAULTS_SQL = f"""
SELECT change_id, first_name, last_name, 'UNKNOWN' AS present_address, permanent_address
FROM {_KEYED} WHERE ok = 'insert'
"""


@dataclass
class ChangeRun:
    employees: DataFrame | None
    salary_sheet: DataFrame | None
    audit: DataFrame | None
    rejected: DataFrame | None
    last_id: int
    out_root: str


def append_audit(spark: SparkSession, audit: DataFrame, path: str) -> DataFrame:
    """Add audit rows to the table at ``path`` and return the whole table.

    Rows whose run and change_id the table already holds are left out, so a run that is repeated,
    also after it broke off, adds nothing twice.
    """
    try:
        held = spark.read.schema(audit.schema).parquet(path).select("run", "change_id")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        held = None
    new = audit if held is None else audit.join(held, ["run", "change_id"], "left_anti").select(*audit.columns)
    new.write.mode("append").parquet(path)
    return spark.read.schema(audit.schema).parquet(path)


def run_employee_changes(spark: SparkSession, root: str, last_id: int | None = None,
                         as_of: dt.datetime | None = None, view: bool = False,
                         out_root: str | None = None, start: dict[str, DataFrame] | None = None,
                         changes: DataFrame | None = None,
                         outputs: tuple[str, ...] = ("employees", "salary_sheet", "rejected", "audit"),
                         audit_table: str | None = None, run: int = 1) -> ChangeRun:
    """Apply the whole change log to the validated staff table and write every output.

    Writes, under a new folder: the next employees table, salary_sheet without deleted staff's pay
    rows, the rejected requests with reasons, the audit rows and the last id used. ``start`` may
    pass the tables to go on from (employees, salary_sheet); by default the load's accepted staff
    and the stored pay rows. ``changes`` may pass a filtered request set (such as a guard's allowed
    requests). With ``audit_table`` the audit rows are appended to the table at that path, marked
    with the number ``run``.
    """
    tables = load_tables(spark, root, "recruitment_info", "employee_changes", "employees", "salary_sheet")
    if start is None:
        accepted, _ = I.validate_tables(load_tables(spark, root, *BUSINESS_TABLES), only=["employees"])
        start = {"employees": accepted["employees"], "salary_sheet": unique_by_key(tables["salary_sheet"], "salary_id")}
    last = largest_employee_id(tables["employees"]) if last_id is None else last_id
    changes = tables["employee_changes"] if changes is None else changes
    result = X.apply_changes(start["employees"], tables["recruitment_info"], changes, last, view)
    out = out_root or new_output_root(spark, "changes")
    gone = result.deaths.select("employee_id")
    when = as_of or default_as_of(changes)
    frames = {
        "employees": lambda: result.employees,
        "salary_sheet": lambda: start["salary_sheet"].join(gone, "employee_id", "left_anti")
        .select(*start["salary_sheet"].columns),
        "rejected": lambda: result.rejected,
        "audit": lambda: X.stamp_audit(result.audit, when),
    }
    names = {"employees": "employees", "salary_sheet": "salary_sheet", "rejected": "rejected_changes",
             "audit": "employee_audit"}
    written = {k: write_table(frames[k](), f"{out}/{names[k]}.parquet") for k in outputs}
    if audit_table:
        numbered = written["audit"].select(F.lit(run).alias("run"), *written["audit"].columns)
        written["audit"] = append_audit(spark, numbered, audit_table)
    inserted = result.inserted.count()
    _write_last_id(spark, out, last + inserted)
    return ChangeRun(written.get("employees"), written.get("salary_sheet"), written.get("audit"),
                     written.get("rejected"), last + inserted, out)


def successive_change_runs(spark: SparkSession, root: str, cuts: list[int] | None = None,
                           audit_table: str | None = None) -> DataFrame:
    """Apply the change log in several runs, each going on from the last, under one audit table.

    ``cuts`` are ascending change_ids, each the last that a run takes; a final run takes the rest.
    By default there is one, half the largest change_id. Returns the audit table, with the number
    of the run that added each row. The tables lie in buckets of neighbouring ids, and each run rewrites
    only those that its requests reach.
    """
    tables = load_tables(spark, root, *BUSINESS_TABLES, "employee_changes")
    changes = tables["employee_changes"]
    if cuts is None:
        cuts = [(changes.agg(F.max("change_id")).first()[0] or 0) // 2]
    out = new_output_root(spark, "successive-runs")
    accepted, _ = I.validate_tables(tables, only=["employees"])
    staff = lay_out_staff(accepted["employees"], tables["recruitment_info"], unique_by_key(tables["salary_sheet"], "salary_id"),
                          largest_employee_id(tables["employees"]), f"{out}/start")
    audit = None
    for run, (low, high) in enumerate(zip([None, *cuts], [*cuts, None]), 1):
        part = changes if low is None else changes.where(F.col("change_id") > low)
        part = part if high is None else part.where(F.col("change_id") <= high)
        staff, result = apply_to_buckets(staff, part, f"{out}/run-{run}")
        rows = X.stamp_audit(result.audit, default_as_of(part))
        audit = append_audit(spark, rows.select(F.lit(run).alias("run"), *rows.columns), audit_table or f"{out}/employee_audit.parquet")
    return audit


def apply_employee_changes(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    return run_employee_changes(spark, root, last_id).employees


APPLY_EMPLOYEE_CHANGES_SQL = _final_employees_sql(False)


def write_through_view(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    return run_employee_changes(spark, root, last_id, view=True).employees


WRITE_THROUGH_VIEW_SQL = _final_employees_sql(True)


def employee_audit_log(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The audit rows of one application of the change log; ``run_employee_changes`` with an
    ``audit_table`` adds them to one that earlier runs have filled."""
    return run_employee_changes(spark, root, as_of=as_of, outputs=("audit",)).audit


EMPLOYEE_AUDIT_LOG_SQL = f"""
WITH {changes_sql(False)},
upd AS (SELECT a.change_id, b.employee_id, a.first_name, a.last_name, b.joining_date, b.present_address,
               b.permanent_address, a.mobile_no, b.email_address, a.emp_nid
        FROM applied a JOIN births b ON a.employee_id = b.employee_id),
audit AS (
  SELECT change_id, {", ".join(EMPLOYEE_COLUMNS)}, '{X.AUDIT_INSERT}' AS audit_action FROM ins
  UNION ALL SELECT *, '{X.AUDIT_UPDATE}' FROM upd
  UNION ALL SELECT d.death, {", ".join("s." + c for c in EMPLOYEE_COLUMNS)}, '{X.AUDIT_DELETE}'
  FROM deaths d JOIN state s ON s.employee_id = d.employee_id)
SELECT *, CAST((SELECT max(change_ts) FROM employee_changes) AS TIMESTAMP) AS audit_timestamp FROM audit
"""

SUCCESSIVE_CHANGE_RUNS_SQL = f"""
WITH whole AS ({EMPLOYEE_AUDIT_LOG_SQL}), cut AS (SELECT max(change_id) // 2 AS last FROM employee_changes)
SELECT CAST(CASE WHEN change_id <= last THEN 1 ELSE 2 END AS INTEGER) AS run, whole.* EXCLUDE (audit_timestamp),
       CASE WHEN change_id <= last THEN (SELECT max(change_ts) FROM employee_changes, cut WHERE change_id <= last)
            ELSE (SELECT max(change_ts) FROM employee_changes, cut WHERE change_id > last) END AS audit_timestamp
FROM whole, cut
"""


def employee_history_versions(spark: SparkSession, root: str, last_id: int | None = None,
                              history_path: str | None = None, out_root: str | None = None) -> DataFrame:
    """Versioned staff history from one run; merged into an existing history table if given."""
    tables = load_tables(spark, root, "recruitment_info", "employee_changes", "employees")
    accepted, _ = I.validate_tables(load_tables(spark, root, *BUSINESS_TABLES), only=["employees"])
    last = largest_employee_id(tables["employees"]) if last_id is None else last_id
    result = X.apply_changes(accepted["employees"], tables["recruitment_info"],
                             tables["employee_changes"], last)
    versions = X.history_versions(result)
    if history_path:
        versions = X.merge_history(spark.read.parquet(history_path), versions)
    out = out_root or new_output_root(spark, "history")
    return write_table(versions, f"{out}/employee_history.parquet")


EMPLOYEE_HISTORY_VERSIONS_SQL = f"""
WITH {changes_sql(False)},
v AS (
  SELECT employee_id, 1 AS version, birth AS from_change_id, {", ".join(EMPLOYEE_COLUMNS[1:])} FROM births
  UNION ALL
  SELECT a.employee_id, CAST(1 + row_number() OVER (PARTITION BY a.employee_id ORDER BY a.change_id) AS INTEGER),
         a.change_id, a.first_name, a.last_name, b.joining_date, b.present_address, b.permanent_address,
         a.mobile_no, b.email_address, a.emp_nid
  FROM applied a JOIN births b ON a.employee_id = b.employee_id),
w AS (SELECT v.*, coalesce(lead(from_change_id) OVER (PARTITION BY employee_id ORDER BY version), d.death) AS to_change_id
      FROM v LEFT JOIN deaths d USING (employee_id))
SELECT employee_id, CAST(version AS INTEGER) AS version, from_change_id, to_change_id,
       {", ".join(EMPLOYEE_COLUMNS[1:])}, to_change_id IS NULL AS is_current
FROM w
"""


def answer_select_requests(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    """Each select request with the staff record it named, as it stood at that moment."""
    tables = load_tables(spark, root, *BUSINESS_TABLES, "employee_changes")
    accepted, _ = I.validate_tables(tables, only=["employees"])
    last = largest_employee_id(tables["employees"]) if last_id is None else last_id
    result = X.apply_changes(accepted["employees"], tables["recruitment_info"], tables["employee_changes"], last)
    return X.answer_selects(result, tables["employee_changes"])


ANSWER_SELECT_REQUESTS_SQL = f"""
WITH history AS ({EMPLOYEE_HISTORY_VERSIONS_SQL}),
asked AS (SELECT change_id, employee_id FROM {_KEYED} WHERE tk = 'hrm.employees' AND ok = 'select' AND employee_id IS NOT NULL)
SELECT a.change_id, a.employee_id, h.employee_id IS NOT NULL AS found, {", ".join("h." + c for c in EMPLOYEE_COLUMNS[1:])}
FROM asked a LEFT JOIN history h ON h.employee_id = a.employee_id AND coalesce(h.from_change_id, -1) < a.change_id
     AND (h.to_change_id IS NULL OR h.to_change_id > a.change_id)
"""


def nightly_hr_refresh(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       out_root: str | None = None, publish_to: str | None = None) -> DataFrame:
    """Load and validate, apply the change log, audit, rebuild the payroll roster; report counts.

    Every output goes to a fresh folder and a manifest naming that folder is written last. Then
    an entry is added at ``publish_to`` (by default a folder beside the outputs), so readers of
    ``current_refresh`` switch to a run only once all its outputs are complete. A rerun
    after a failure starts in a new folder and gives the same outputs.
    """
    out = out_root or new_output_root(spark, "nightly")
    tables = load_tables(spark, root, *BUSINESS_TABLES)
    accepted, quarantine = I.validate_tables(tables)
    quarantine = write_table(quarantine, f"{out}/quarantine.parquet")
    loaded = {n: write_table(df, f"{out}/accepted/{n}.parquet") for n, df in accepted.items()}
    run = run_employee_changes(spark, root, as_of=as_of, out_root=f"{out}/changes",
                               start={"employees": loaded["employees"],
                                      "salary_sheet": unique_by_key(tables["salary_sheet"], "salary_id")})
    roster = write_table(payroll_roster(run.employees, tables["recruitment_info"], tables["departments"],
                                        tables["designations"], run.salary_sheet),
                         f"{out}/payroll_roster.parquet")
    counts = [("quarantine", quarantine.count()), ("employees", run.employees.count()),
              ("salary_sheet", run.salary_sheet.count()),
              ("rejected_changes", run.rejected.select("change_id").distinct().count()),
              ("employee_audit", run.audit.count()), ("payroll_roster", roster.count())]
    report = spark.createDataFrame(counts, "table_name string, row_count long")
    manifest = write_table(report.withColumn("location", F.lit(out)), f"{out}/_manifest.parquet")
    # Append-only: each complete run adds one entry; readers take the newest.
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    publish_to = publish_to or f"{checkpoint_location(spark).rstrip('/')}/workforce-out/published-refreshes"
    (spark.createDataFrame([(out, stamp)], "location string, published_at timestamp_ntz")
     .write.parquet(f"{publish_to}/run={out.rsplit('/', 1)[-1]}"))
    return manifest.select("table_name", "row_count")


def current_refresh(spark: SparkSession, publish_to: str | None = None) -> str:
    """Folder of the latest complete nightly refresh published at ``publish_to``."""
    publish_to = publish_to or f"{checkpoint_location(spark).rstrip('/')}/workforce-out/published-refreshes"
    return spark.read.parquet(publish_to).orderBy(F.col("published_at").desc()).first()["location"]
