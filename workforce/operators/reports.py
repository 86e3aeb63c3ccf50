"""Staff and payroll reports: joins, filters and views over the HR tables.

Inputs are DataFrames typed by ``workforce.schemas``. Every report treats exactly repeated rows as
one row, and compares text with ``text_key`` (case and trailing blanks ignored).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.money import gross_pay
from workforce.functions.text import matches_like, text_key
from workforce.operators.joins import full_join, left_join
from workforce.schemas import EMPLOYEE_COLUMNS, PAY_COMPONENTS, SALARY_COLUMNS
from workforce.sources import distinct_rows, unique_by_key
from workforce.sources.tables import materialize

ROSTER_COLUMNS = ["employee_id", "first_name", "joining_date", "email_address", "recruitment_id",
                  "dept_name", "designation", "salary_id", *PAY_COMPONENTS]


def _postings_with_titles(rec: DataFrame, dept: DataFrame, desig: DataFrame) -> DataFrame:
    """Postings joined to their department and designation names (inner joins)."""
    return (rec.select("recruitment_id", "employee_id", "department_id", "designation_id")
            .join(dept.select("department_id", "dept_name"), "department_id")
            .join(desig.select("designation_id", "designation"), "designation_id"))


def payroll_roster(emp: DataFrame, rec: DataFrame, dept: DataFrame, desig: DataFrame,
                   sal: DataFrame) -> DataFrame:
    """Every posting of every employee against each of that employee's pay rows, with gross pay.

    Postings and pay rows both hang off the employee, so the result is postings x pay rows per
    employee. The narrow side (employee, posting, names) is built and written first, so that
    adaptive execution can split a hot employee when the pay rows join it last.
    """
    people = distinct_rows(emp).select("employee_id", "first_name", "joining_date", "email_address")
    posted = materialize(people.join(_postings_with_titles(rec, dept, desig), "employee_id"), "posted-staff")
    pay = unique_by_key(sal, "salary_id").select("employee_id", "salary_id", *PAY_COMPONENTS)
    return (posted.join(pay, "employee_id")
            .withColumn("gross_salary", gross_pay())
            .select(*ROSTER_COLUMNS, "gross_salary"))


def staff_directory(emp: DataFrame, rec: DataFrame, dept: DataFrame) -> DataFrame:
    """Each posted employee row with a 'First Last, email' label and the department name."""
    people = distinct_rows(emp)
    return (people.join(rec.select("recruitment_id", "employee_id", "department_id"), "employee_id")
            .join(dept.select("department_id", "dept_name"), "department_id")
            .select("employee_id", "recruitment_id",
                    F.concat("first_name", F.lit(" "), "last_name", F.lit(", "),
                             "email_address").alias("contact"),
                    "dept_name"))


def salary_details_report(emp: DataFrame, sal: DataFrame, rec: DataFrame,
                          dept: DataFrame) -> DataFrame:
    """Distinct (employee, names, department, four pay components) over postings and pay rows.

    The distinct set of a per-employee product is the product of per-employee distinct sets, so
    each side is reduced before the join: the fan-out is over distinct values, not raw rows.
    """
    names = emp.select("employee_id", "first_name", "last_name").distinct()
    depts = (rec.select("employee_id", "department_id")
             .join(dept.select("department_id", "dept_name"), "department_id")
             .select("employee_id", "dept_name").distinct())
    pay = sal.select("employee_id", "basic_salary", "house_rent", "medical", "mobile_bill").distinct()
    staff, pay = materialize(names.join(depts, "employee_id"), "staff"), materialize(pay, "distinct-pay")
    return (staff.join(pay, "employee_id")
            .select("employee_id", "first_name", "last_name", "dept_name", "basic_salary",
                    "house_rent", "medical", "mobile_bill"))


def _pay_prefixed(sal: DataFrame) -> DataFrame:
    pay = unique_by_key(sal, "salary_id")
    return pay.select("salary_id", F.col("employee_id").alias("sal_employee_id"), *PAY_COMPONENTS)


def employees_with_salaries(emp: DataFrame, sal: DataFrame) -> DataFrame:
    """Left join: every employee row with each of its pay rows, or once with NULL pay columns."""
    people = distinct_rows(emp)
    pay = _pay_prefixed(sal)
    return (left_join(people, pay, "employee_id", "sal_employee_id", (emp.select("employee_id"), sal.select("employee_id")))
            .select(*EMPLOYEE_COLUMNS, "salary_id", "sal_employee_id", *PAY_COMPONENTS))


def salaries_with_employees(sal: DataFrame, emp: DataFrame) -> DataFrame:
    """Right join from the pay side: the same rows as employees_with_salaries, pay columns first."""
    people = distinct_rows(emp)
    pay = _pay_prefixed(sal)
    return (left_join(people, pay, "employee_id", "sal_employee_id", (emp.select("employee_id"), sal.select("employee_id")))
            .select("salary_id", "sal_employee_id", *PAY_COMPONENTS, *EMPLOYEE_COLUMNS))


def full_payroll_outer(emp: DataFrame, rec: DataFrame, dept: DataFrame, desig: DataFrame,
                       sal: DataFrame) -> DataFrame:
    """The roster with full outer joins, in source order, keeping every row of every table.

    Departments and titles are short lists, joined from the side that names them; those that no
    posting names are found from the postings alone and added as rows of their own.
    """
    e = distinct_rows(emp).select(F.col("employee_id").alias("e_employee_id"), "first_name",
                                  "joining_date", "email_address")
    r = rec.select("recruitment_id", F.col("employee_id").alias("r_employee_id"),
                   F.col("department_id").alias("r_department_id"),
                   F.col("designation_id").alias("r_designation_id"))
    d = dept.select(F.col("department_id").alias("d_department_id"), "dept_name")
    g = desig.select(F.col("designation_id").alias("g_designation_id"), "designation")
    s = unique_by_key(sal, "salary_id").select(
        "salary_id", F.col("employee_id").alias("s_employee_id"), *PAY_COMPONENTS)
    posted = full_join(e, r, "e_employee_id", "r_employee_id", (emp.select("employee_id"), rec.select("employee_id")))
    named = (posted.join(d, posted["r_department_id"] == d["d_department_id"], "left")
             .join(g, F.col("r_designation_id") == g["g_designation_id"], "left"))
    for names, key, used in ((d, "d_department_id", "r_department_id"), (g, "g_designation_id", "r_designation_id")):
        unused = names.join(r.select(used).distinct(), F.col(key) == F.col(used), "left_anti")
        named = named.unionByName(unused, allowMissingColumns=True)
    named = materialize(named, "named-postings")
    out = full_join(named, s, "e_employee_id", "s_employee_id", (named.select("e_employee_id"), sal.select("employee_id")))
    return out.select(F.col("e_employee_id").alias("employee_id"), "first_name", "joining_date",
                      "email_address", "recruitment_id", "dept_name", "designation", "salary_id",
                      *PAY_COMPONENTS)


def department_title_grid(dept: DataFrame, desig: DataFrame) -> DataFrame:
    """Every department with every job title (a product of two fixed lookup lists)."""
    d = dept.select("department_id", "dept_name", F.col("description").alias("dept_description"))
    return d.crossJoin(desig.select("designation_id", "designation", "remarks"))


def employees_with_peers(emp: DataFrame) -> DataFrame:
    """Ids for which some other id exists: every distinct id once two or more distinct ids exist.

    The theta self-join on '<>' is replaced by a join to the one-row (min, max) of all ids.
    """
    ids = emp.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    span = ids.agg(F.min("employee_id").alias("_lo"), F.max("employee_id").alias("_hi"))
    return (ids.crossJoin(F.broadcast(span))
            .where((F.col("employee_id") != F.col("_lo")) | (F.col("employee_id") != F.col("_hi")))
            .select("employee_id"))


def locations_in_subquery(loc: DataFrame, place: str) -> DataFrame:
    """Locations whose name equals any name the subquery (names equal to place) returns."""
    sub = (loc.where(text_key("posting_location") == text_key(F.lit(place)))
           .select(text_key("posting_location").alias("_k")).distinct())
    return loc.join(sub, text_key(loc["posting_location"]) == sub["_k"], "left_semi")


def salary_cte_full_join(sal: DataFrame) -> DataFrame:
    """Pay rows full-joined to the rows with rent below mobile bill, salary id = basic salary.

    Many rows share a basic salary, so the CTE side has hot keys.
    """
    s = materialize(unique_by_key(sal, "salary_id"), "pay-rows")
    c = (s.where(F.col("house_rent") < F.col("mobile_bill"))
         .select(*[F.col(c).alias("cte_" + c) for c in ["employee_id", *PAY_COMPONENTS]]))
    left = s.withColumn("_s_key", F.col("salary_id").cast("decimal(24,4)"))
    right = c.withColumn("_c_key", F.col("cte_basic_salary").cast("decimal(24,4)"))
    out = full_join(left, right, "_s_key", "_c_key")
    return out.select(*SALARY_COLUMNS, *["cte_" + c for c in ["employee_id", *PAY_COMPONENTS]])


def earliest_joiners(emp: DataFrame, rec: DataFrame, dept: DataFrame, n: int = 2) -> DataFrame:
    """First n postings by joining date (NULL first), then id, posting id, other employee columns.

    A top-n: each task keeps its best n rows and only those are merged.
    """
    people = distinct_rows(emp)
    rest = [c for c in EMPLOYEE_COLUMNS if c not in ("employee_id", "joining_date")]
    joined = (people.join(rec.select("recruitment_id", "employee_id", "department_id"), "employee_id")
              .join(dept.select("department_id", "dept_name"), "department_id"))
    order = [F.col(c).asc_nulls_first() for c in ["joining_date", "employee_id", "recruitment_id", *rest]]
    return (joined.orderBy(*order).limit(n)
            .select("employee_id", "first_name", "joining_date", "recruitment_id", "dept_name"))


def employee_ids_union(emp: DataFrame, sal: DataFrame) -> DataFrame:
    return emp.select("employee_id").union(sal.select("employee_id")).distinct()


def employees_without_salary(emp: DataFrame, sal: DataFrame) -> DataFrame:
    ids = emp.select("employee_id").distinct()
    # Distinct pay-row ids first: map-side de-duplication leaves one row per id, hot ids included.
    return ids.join(sal.select("employee_id").distinct(), "employee_id", "left_anti")


def unused_departments_and_titles(dept: DataFrame, desig: DataFrame, rec: DataFrame) -> DataFrame:
    # The postings reduce to their few distinct keys before the anti joins.
    d = (dept.join(rec.select("department_id").distinct(), "department_id", "left_anti")
         .select(F.lit("department").alias("kind"), F.col("department_id").alias("id"),
                 F.col("dept_name").alias("name")))
    g = (desig.join(rec.select("designation_id").distinct(), "designation_id", "left_anti")
         .select(F.lit("designation").alias("kind"), F.col("designation_id").alias("id"),
                 F.col("designation").alias("name")))
    return d.unionByName(g)


def employee_info(emp: DataFrame, view_name: str | None = None) -> DataFrame:
    """Every employee column except the national id; optionally registered as a temp view."""
    out = distinct_rows(emp).select(*[c for c in EMPLOYEE_COLUMNS if c != "emp_nid"])
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def posting_keys(rec: DataFrame, view_name: str | None = None) -> DataFrame:
    """A posting's four foreign keys; selecting them by name fails if one is missing."""
    out = rec.select("employee_id", "department_id", "designation_id", "location_id")
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def salary_history(sal: DataFrame, salary_id: int = 1) -> DataFrame:
    return unique_by_key(sal.where(F.col("salary_id") == F.lit(salary_id)), "salary_id")


def search_name(emp: DataFrame, prefix: str) -> DataFrame:
    """First and last names where either starts with prefix, ignoring case; '%' and '_' are wildcards."""
    pattern = prefix + "%"
    hit = matches_like("first_name", pattern, True) | matches_like("last_name", pattern, True)
    return distinct_rows(emp).where(hit).select("first_name", "last_name")


def find_by_first_or_last_name(emp: DataFrame, first: str, last: str) -> DataFrame:
    hit = ((text_key("first_name") == text_key(F.lit(first)))
           | (text_key("last_name") == text_key(F.lit(last))))
    return distinct_rows(emp).where(hit)


def find_salary_by_employee_and_basic(sal: DataFrame, employee_id: int = 1001,
                                      basic: Decimal | str = Decimal("20000.00")) -> DataFrame:
    amount = F.lit(Decimal(str(basic)))
    # Copies of a pay row are identical, so filtering before removing copies is the same result
    # and lets Parquet skip rows.
    return unique_by_key(sal.where((F.col("employee_id") == F.lit(employee_id))
                                   & (F.col("basic_salary") == amount)), "salary_id")


def employees_in_id_range(emp: DataFrame, lo: int, hi: int) -> DataFrame:
    return distinct_rows(emp).where(F.col("employee_id").between(lo, hi))


def employees_in_id_list(emp: DataFrame, ids: list) -> DataFrame:
    wanted = [int(i) for i in ids if i is not None]
    return emp.select("employee_id").where(F.col("employee_id").isin(wanted)).distinct()


def employees_outside_places(emp: DataFrame, places: list[str]) -> DataFrame:
    keys = sorted({p.rstrip(" ").lower() for p in places})
    addr = F.col("permanent_address")
    return distinct_rows(emp).where(addr.isNotNull() & ~text_key(addr).isin(keys))


def employees_by_mobile_prefix(emp: DataFrame, pattern: str = "01852%") -> DataFrame:
    """Mobile numbers (trailing blanks removed) matching a LIKE pattern, case-sensitively.

    For a pattern that starts with literal text, that text is also required of the stored value,
    which Parquet can test from its statistics before decoding rows.
    """
    lead = ""
    for ch in pattern:
        if ch in "%_":
            break
        lead += ch
    rows = distinct_rows(emp)
    if lead.rstrip(" "):
        rows = rows.where(F.col("mobile_no").startswith(lead.rstrip(" ")))
    return rows.where(matches_like(F.rtrim("mobile_no"), pattern))


def rent_below_mobile_bill(sal: DataFrame) -> DataFrame:
    return unique_by_key(sal.where(F.col("house_rent") < F.col("mobile_bill")), "salary_id")


def basic_plus_rent_above(sal: DataFrame, min_pay: Decimal | int = 10500) -> DataFrame:
    return unique_by_key(sal.where(F.col("basic_salary") + F.col("house_rent") > F.lit(Decimal(str(min_pay)))),
                         "salary_id")


def order_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sort ascending with NULLs first, as the source system's ORDER BY does."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
