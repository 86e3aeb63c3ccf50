"""Column jobs: labels, conditional amounts, rounding, arithmetic, casts, dates and draws.

All are projections of built-in expressions, compiled into the scan's stage.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.dates import (date_style, default_datetime_text, month_name, ntz_literal,
                                       parse_request_date)
from workforce.functions.text import is_numeric_text, text_before, text_key
from workforce.schemas import MONEY, PAY_COMPONENTS
from workforce.sources import distinct_rows, unique_by_key

DUE = "decimal(7,2)"

# Labels of the source system's CASE example: the first name listed maps to 'RIGHT', the second to
# 'BAD', any other name to 'Bad'.
CASE_LABELS = [("Hasan", "RIGHT"), ("Khalil", "BAD")]
CASE_DEFAULT = "Bad"


def first_name_case_labels(emp: DataFrame, mapping: list[tuple[str, str]] = CASE_LABELS,
                           default: str = CASE_DEFAULT) -> DataFrame:
    key = text_key("first_name")
    label: Column | None = None
    for name, value in mapping:
        cond = key == text_key(F.lit(name))
        label = F.when(cond, F.lit(value)) if label is None else label.when(cond, F.lit(value))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return distinct_rows(emp).select("employee_id", "first_name", label.alias("label"))


def salary_due_iif(sal: DataFrame, cutoff: int = 1001, a: Decimal = Decimal("20000.00"),
                   b: Decimal = Decimal("1500.00")) -> DataFrame:
    due = F.when(F.col("employee_id") <= cutoff, F.lit(Decimal(str(a)))).otherwise(F.lit(Decimal(str(b))))
    return unique_by_key(sal, "salary_id").select("salary_id", "employee_id", "basic_salary",
                                                  "house_rent", due.cast(DUE).alias("due"))


def salary_due_choose(sal: DataFrame, cutoff: int = 1001,
                      options: tuple = (Decimal("20000.00"), Decimal("1500.00")),
                      min_pay: Decimal | int = 10500) -> DataFrame:
    """The index-th option (1-based), NULL out of range, for rows with basic + rent above min_pay."""
    index = F.when(F.col("employee_id") <= cutoff, F.lit(1)).otherwise(F.lit(2))
    choices = F.array(*[F.lit(Decimal(str(o))).cast(DUE) for o in options])
    due = F.when((index >= 1) & (index <= len(options)), F.get(choices, index - 1))
    rows = unique_by_key(sal.where(F.col("basic_salary") + F.col("house_rent") > F.lit(Decimal(str(min_pay)))),
                         "salary_id")
    return rows.select("salary_id", "employee_id", "basic_salary", "house_rent",
                       due.cast(DUE).alias("due"))


def _numeric(value) -> Column:
    if isinstance(value, bool) or not isinstance(value, (Number, Decimal)):
        raise TypeError(f"fallback must be a number or a pay column, not {value!r}")
    return F.lit(Decimal(str(value))).cast(MONEY)


def basic_salary_isnull(sal: DataFrame, fallback=0) -> DataFrame:
    value = F.coalesce(F.col("basic_salary"), _numeric(fallback))
    return unique_by_key(sal, "salary_id").select("salary_id", "employee_id", "basic_salary",
                                                  "house_rent", value.alias("basic_or_fallback"))


def basic_salary_coalesce(sal: DataFrame, fallbacks: tuple = ("house_rent", 0)) -> DataFrame:
    terms = [F.col("basic_salary")]
    for f in fallbacks:
        if isinstance(f, str):
            if f not in PAY_COMPONENTS:
                raise TypeError(f"text fallback {f!r} is not a pay column")
            terms.append(F.col(f))
        else:
            terms.append(_numeric(f))
    return unique_by_key(sal, "salary_id").select(
        "salary_id", "employee_id", "basic_salary", "house_rent",
        F.coalesce(*terms).cast(MONEY).alias("first_value"))


def rounded_pay_amounts(sal: DataFrame, column: str = "travel_allowance", digits: int = 1) -> DataFrame:
    """Ceiling, floor, half-away-from-zero rounding and absolute value, exact in decimals."""
    x = F.col(column)
    return unique_by_key(sal, "salary_id").select(
        "salary_id", x.cast(MONEY).alias("amount"), F.ceil(x).cast(MONEY).alias("ceiling_value"),
        F.floor(x).cast(MONEY).alias("floor_value"), F.round(x, digits).cast(MONEY).alias("round_value"),
        F.abs(x).cast(MONEY).alias("abs_value"))


def pay_arithmetic(sal: DataFrame, b: int = 3) -> DataFrame:
    """Integer arithmetic on travel allowance cut to a whole number; division truncates."""
    if int(b) == 0:
        raise ValueError("b must be nonzero")
    a = F.col("travel_allowance").cast("long")
    lb = F.lit(int(b)).cast("long")
    quotient = F.expr(f"CAST(travel_allowance AS BIGINT) div CAST({int(b)} AS BIGINT)")
    return unique_by_key(sal, "salary_id").select(
        "salary_id", a.alias("a"), (a + lb).alias("sum"), (a - lb).alias("difference"),
        (a * lb).alias("product"), quotient.alias("quotient"), (a % lb).alias("remainder"))


def seeded_employee_draw(emp: DataFrame, seed: int) -> DataFrame:
    """md5('<seed>:<id>'), first 8 hex digits as an unsigned 32-bit number, over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("employee_id").cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (emp.select("employee_id").distinct()
            .select("employee_id", (value / F.lit(4294967296.0)).alias("draw")))


def nid_numeric_flags(emp: DataFrame) -> DataFrame:
    return (emp.select("employee_id", "emp_nid").distinct()
            .withColumn("is_numeric", is_numeric_text("emp_nid")))


def cast_pay_values(sal: DataFrame) -> DataFrame:
    return unique_by_key(sal, "salary_id").select(
        "salary_id", F.col("salary_id").cast("string").alias("salary_id_text"), "basic_salary",
        F.round("basic_salary", 0).cast("long").alias("basic_whole"))


def change_time_text(changes: DataFrame) -> DataFrame:
    return unique_by_key(changes, "change_id").select(
        "change_id", "change_ts", default_datetime_text("change_ts").alias("ts_text"))


def formatted_joining_dates(emp: DataFrame) -> DataFrame:
    return distinct_rows(emp).select(
        "employee_id", "joining_date",
        *[date_style("joining_date", s).alias(f"style{s}") for s in range(1, 7)])


def change_date_flags(changes: DataFrame) -> DataFrame:
    parsed = parse_request_date("joining_date_text")
    return unique_by_key(changes, "change_id").select(
        "change_id", "joining_date_text", parsed.isNotNull().cast("int").alias("is_date"),
        parsed.alias("parsed_date"))


def joining_month_parts(emp: DataFrame) -> DataFrame:
    return distinct_rows(emp).select("employee_id", "joining_date",
                                     F.month("joining_date").alias("month_number"),
                                     month_name("joining_date").alias("month_name"))


def stamp_load_times(emp: DataFrame, as_of: dt.datetime | None = None, zone: str = "UTC") -> DataFrame:
    """Local and UTC wall times of one instant on every row; as_of defaults to the clock now."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    utc = ntz_literal(as_of)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return distinct_rows(emp).select("employee_id", "first_name", local.alias("loaded_local"),
                                     utc.alias("loaded_utc"))


def text_before_marker(emp: DataFrame, column: str = "email_address", marker: str = "@") -> DataFrame:
    return (emp.select("employee_id", F.col(column).alias("value")).distinct()
            .withColumn("before", text_before("value", marker)))
