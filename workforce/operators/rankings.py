"""Window reports: numbering, ranks, first and last values, percentiles.

Partitions may be large (a common first name, a shared mobile number, a service account's pay
rows), so ranks use ``rank_rows`` and first/last values and percentiles are computed as grouped
aggregates joined back, which aggregate partially on the map side instead of holding a whole
partition in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.text import text_key
from workforce.operators.ordinals import rank_rows
from workforce.schemas import EMPLOYEE_COLUMNS, MONEY
from workforce.sources import distinct_rows, unique_by_key
from workforce.sources.tables import materialize

ORDER_CHOICES = ("employee_id", "joining_date")


def _rest(*used: str) -> list[str]:
    return [c for c in EMPLOYEE_COLUMNS if c not in used]


def first_name_ranking(emp: DataFrame, kind: str, order_by: str = "employee_id",
                       n: int = 4) -> DataFrame:
    """row_number, rank, dense_rank or ntile among staff sharing a first name (text key)."""
    if order_by not in ORDER_CHOICES:
        raise ValueError(f"order_by must be one of {ORDER_CHOICES}")
    rows = distinct_rows(emp).withColumn("_part", text_key("first_name"))
    ranked = rank_rows(rows, ["_part"], [order_by], _rest(order_by), want=(kind,), ntiles=n)
    cols = {"row_number": ["row_number", "first_name", "employee_id", "joining_date", "mobile_no"],
            "ntile": ["ntile", "first_name", "employee_id", "joining_date", "mobile_no"],
            "rank": ["rank", "first_name", "employee_id", "joining_date"],
            "dense_rank": ["dense_rank", "first_name", "employee_id", "joining_date"]}[kind]
    return ranked.select(*cols)


def _mobile_rows(emp: DataFrame) -> DataFrame:
    return distinct_rows(emp).withColumn("_part", text_key("mobile_no"))


def mobile_first_value(emp: DataFrame) -> DataFrame:
    """First name of each mobile group's first row by id, then the other columns (NULLs first)."""
    rows = _mobile_rows(emp)
    order = F.struct(*[F.col(c) for c in ["employee_id", *_rest("employee_id")]])
    first = rows.groupBy("_part").agg(F.min_by("first_name", order).alias("first_in_group"))
    first = materialize(first, "first-names")  # lets the join split a number that very many share
    return (rows.join(first, "_part")
            .select("employee_id", "mobile_no", "first_name", "first_in_group"))


def mobile_last_value(emp: DataFrame) -> DataFrame:
    """Last first name so far in id order, the frame ending with every row sharing the row's id.

    The frame's last row always carries the row's own id, so the value is the last row (by the
    remaining columns) among rows with the same mobile group and id.
    """
    rows = _mobile_rows(emp)
    order = F.struct(*[F.col(c) for c in _rest("employee_id")])
    last = (rows.groupBy("_part", "employee_id")
            .agg(F.max_by("first_name", order).alias("last_so_far")))
    return (rows.join(last, ["_part", "employee_id"])
            .select("employee_id", "mobile_no", "first_name", "last_so_far"))


def joining_date_distribution(emp: DataFrame, kind: str) -> DataFrame:
    """percent_rank or cume_dist by id among staff who joined on the same date."""
    rows = distinct_rows(emp)
    ranked = rank_rows(rows, ["joining_date"], ["employee_id"], _rest("employee_id", "joining_date"),
                       want=(kind,))
    return ranked.select("employee_id", "joining_date", "last_name", kind)


def order_statistics(rows: DataFrame, group: str, value: str, rank: Callable[[Column], Column], step: int = 1_000) -> DataFrame:
    """(group, size, rank, at, next): per group, the values ranked ``rank`` and one further.

    ``rank`` (from 1) is a function of the group's number of values; NULL values have no rank, and a group
    of only those gets NULLs. Rows are not numbered: they are counted per value, the counts summed over
    spans of ``step``, and only the span that holds the rank is looked at value by value. So a group with
    most of the rows is first reduced where its rows lie.
    """
    span = F.floor(F.col(value) / step)
    counts = materialize(rows.groupBy(group, value).agg(F.count("*").alias("copies")).withColumn("span", span), "value-counts")
    spans = counts.where(F.col(value).isNotNull()).groupBy(group, "span").agg(F.sum("copies").alias("held"))
    whole = Window.partitionBy(group)
    spans = spans.select(group, "span", "held", F.sum("held").over(whole.orderBy("span")).alias("last"), F.sum("held").over(whole).alias("size"))
    spans = spans.withColumn("rank", rank(F.col("size"))).where("last >= rank AND last - held <= rank")
    c, s = counts.alias("c"), spans.alias("s")
    near = c.join(s, F.col(f"c.{group}").eqNullSafe(F.col(f"s.{group}")) & (F.col("c.span") == F.col("s.span"))).select(
        f"c.{group}", f"c.{value}", "copies", "size", "rank",
        (F.col("last") - F.col("held") + F.sum("copies").over(Window.partitionBy(f"c.{group}", "c.span").orderBy(f"c.{value}"))).alias("up_to"))
    holds = lambda place: F.max(F.when((F.col("up_to") >= place) & (F.col("up_to") - F.col("copies") < place), F.col(value)))
    empty = counts.where(F.col(value).isNull()).select(group, value, "copies", *[F.lit(None).cast("long").alias(c) for c in ("size", "rank", "up_to")])
    # Written out, so that the join with the rows can split a group with very many.
    return materialize(near.union(empty).groupBy(group).agg(
        F.max("size").alias("size"), F.max("rank").alias("rank"), holds(F.col("rank")).alias("at"), holds(F.col("rank") + 1).alias("next")), "order-statistics")


def _on_pay_rows(sal: DataFrame, group: str, rank: Callable[[Column], Column], value: Column, name: str) -> DataFrame:
    """Every pay row once, with ``value`` of its group's order statistics; NULL where the group is NULL."""
    rows = unique_by_key(sal, "salary_id").select(*dict.fromkeys(["salary_id", "employee_id", "basic_salary", group]))
    found = order_statistics(rows, group, "basic_salary", rank).select(
        F.col(group).alias("_group"), F.when(F.col(group).isNotNull(), value).alias(name))
    return rows.join(found, F.col(group).eqNullSafe(F.col("_group"))).select("salary_id", "employee_id", "basic_salary", name)


def basic_salary_percentile_cont(sal: DataFrame, p: float | Decimal = Decimal("0.4"),
                                 group: str = "employee_id") -> DataFrame:
    """Interpolated percentile of basic salary per group, on every pay row of the group.

    With h = (n - 1) p the value is x[floor h + 1] + frac(h) (x[floor h + 2] - x[floor h + 1]),
    computed in exact decimals from the two order statistics, then given as a double.
    """
    h = (F.col("size") - 1) * F.lit(Decimal(str(p)))
    value = F.col("at") + (h - F.floor(h)) * (F.coalesce("next", "at") - F.col("at"))
    return _on_pay_rows(sal, group, lambda n: F.floor((n - 1) * F.lit(Decimal(str(p)))) + 1, value.cast("double"), "percentile_cont")


def basic_salary_percentile_disc(sal: DataFrame, p: float | Decimal = Decimal("0.5"),
                                 group: str = "employee_id") -> DataFrame:
    """Smallest stored basic salary whose cumulative share i / n reaches p, per group."""
    rank = lambda n: F.greatest(F.ceil(n * F.lit(Decimal(str(p)))), F.lit(1))
    return _on_pay_rows(sal, group, rank, F.col("at").cast(MONEY), "percentile_disc")
