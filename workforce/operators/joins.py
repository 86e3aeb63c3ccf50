"""Outer joins that read each side once and spread the keys that hold very many rows.

Adaptive execution splits such keys in inner joins, but neither on the optional side of an outer
join nor in a full one. Here the rows of each key are counted first, from the key columns alone. A
hot key's rows are cut into parts on both sides, and every part of one side meets every part of the
other: each row is sent once for each part of the other side. Of a hot key that stands on both
sides, every row has a match in one of these places, so its rows without a match elsewhere are
dropped. Keys on one side only, and NULL, are spread without copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.sources.tables import materialize

HOT_ROWS = 1_000_000     # rows of one key, on one side, that one task joins


def hot_keys(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """(_key, _left, _right, _met) of keys with over ``most`` rows on a side: parts of each side, and
    whether rows of both meet. ``left`` and ``right`` have the key as their only column."""
    sides = left.toDF("_key").withColumn("_n", F.lit(1)).unionByName(right.toDF("_key").withColumn("_m", F.lit(1)), allowMissingColumns=True)
    counts = sides.groupBy("_key").agg(F.count("_n").alias("_n"), F.count("_m").alias("_m"))
    parts = [F.greatest(F.lit(1), F.ceil(F.col(n) / most)).cast("int").alias(out) for n, out in (("_n", "_left"), ("_m", "_right"))]
    return counts.where(F.greatest("_n", "_m") > most).select(
        "_key", *parts, (F.col("_key").isNotNull() & (F.col("_n") > 0) & (F.col("_m") > 0)).alias("_met"))


def _spread(side: DataFrame, key: str, hot: DataFrame, own: str, other: str, name: str) -> DataFrame:
    """The rows with their part, and a copy for each part of the other side, as <name>_left and <name>_right."""
    part = F.coalesce(F.pmod(F.xxhash64(*side.columns), F.col(own)).cast("int"), F.lit(0))
    copies = F.when(F.col("_met"), F.sequence(F.lit(0), F.col(other) - 1)).otherwise(F.array(F.lit(0)))
    return side.join(hot, side[key].eqNullSafe(hot["_key"]), "left").select(
        *side.columns, F.coalesce("_met", F.lit(False)).alias(f"{name}_met"), part.alias(name + own), F.explode(copies).alias(name + other))


def _outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str, kind: str,
           keys: tuple[DataFrame, DataFrame] | None) -> DataFrame:
    keys = keys or (left.select(left_key), right.select(right_key))
    hot = materialize(hot_keys(*keys, HOT_ROWS), "hot-keys")
    if hot.isEmpty():
        return left.join(right, left[left_key] == right[right_key], kind)
    a, b = _spread(left, left_key, hot, "_left", "_right", "_a"), _spread(right, right_key, hot, "_right", "_left", "_b")
    same: Column = (a[left_key] == b[right_key]) & (a["_a_left"] == b["_b_left"]) & (a["_a_right"] == b["_b_right"])
    matched = F.col("_a_met").isNotNull() & F.col("_b_met").isNotNull()
    return a.join(b, same, kind).where(matched | ~F.coalesce("_a_met", "_b_met")).select(*left.columns, *right.columns)


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              keys: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` ON left_key = right_key; column names must not overlap.

    Where a side is costly to compute, ``keys`` can name tables of one column to count instead, which
    hold the same keys at least as often. Rows equal in all columns stay in one part.
    """
    return _outer(left, right, left_key, right_key, "left", keys)


def full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              keys: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``left`` FULL OUTER JOIN ``right`` ON left_key = right_key, as ``left_join`` otherwise."""
    return _outer(left, right, left_key, right_key, "full", keys)
