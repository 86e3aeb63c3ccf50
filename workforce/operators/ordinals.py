"""Row numbering and ranking that stays spread over many tasks when one group is huge.

A plain ``Window.partitionBy(k)`` sends every row of a key to one task, so a key holding a third of
the rows (a common first name, a shared service account) would serialise a third of the job. Here
rows are range-partitioned on (partition key, order key) into many buckets of similar size; each
bucket numbers its own rows, bucket sizes are counted, and the running totals of those counts
(one row per bucket and key, a small table) are added back as offsets. Equal sort keys always land
in one bucket, so numbering is exactly that of a single ordered pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.session import require_checkpoint_location
from workforce.sources.tables import materialize

_BUCKET = "_ord_bucket"
_LOCAL = "_ord_local"
BUCKET_BYTES = 64 << 20      # of compressed columns


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    """Join condition on equal columns of two aliased frames, NULL matching NULL."""
    conds = [F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    """Buckets of near ``BUCKET_BYTES`` of the stored tables that the rows come from.

    The files' sizes are known from listing them, so nothing is counted. There are never fewer buckets
    than shuffle partitions.
    """
    if buckets:
        return buckets
    session = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    # A source of unknown size reports the largest number there is.
    known = sum(size for size in sizes if size < 1 << 62)
    return max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-known // BUCKET_BYTES))


def number_rows(df: DataFrame, partition_by: list[str], order_by: list[str],
                out: str = "row_number", size_col: str | None = None,
                buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each partition in ``order_by`` order (ascending, NULLs first).

    ``order_by`` should make the order total (add tie-breakers); NULL partition values form one
    partition. With ``size_col`` the partition's row count is added too. Partition and order
    columns must be plain columns of ``df``.
    """
    require_checkpoint_location(df.sparkSession)
    n = _bucket_count(df, buckets)
    sort = [F.col(c).asc_nulls_first() for c in partition_by + order_by]
    local_w = Window.partitionBy(_BUCKET, *partition_by).orderBy(*sort[len(partition_by):])
    local = df.repartitionByRange(n, *sort)
    if partition_by:
        local = local.withColumn(_BUCKET, F.spark_partition_id()).withColumn(_LOCAL, F.row_number().over(local_w))
    else:
        # A bucket is one task's rows, so they are counted in their order there; a window would shuffle them again.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        local = local.sortWithinPartitions(*sort).withColumns({_BUCKET: F.spark_partition_id(), _LOCAL: place + 1})
    # Both branches below must see the same bucket of every row: materialise once.
    local = materialize(local, "ordinals")

    stats = local.groupBy(*partition_by, _BUCKET).agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.partitionBy(*partition_by).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_ord_offset", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)))
    if size_col:
        stats = stats.withColumn("_ord_size", F.sum("_ord_n").over(Window.partitionBy(*partition_by)))
    stats = stats.drop("_ord_n")
    if not partition_by:
        # One row per bucket: sent to the rows, which then need no shuffle of their own.
        stats = F.broadcast(materialize(stats, "bucket-offsets"))
    s = stats.alias("_ord_s")
    joined = local.alias("_ord_l").join(s, _null_safe_on("_ord_l", "_ord_s", partition_by + [_BUCKET]))
    cols = [F.col(f"_ord_l.`{c}`") for c in df.columns]
    cols.append((F.col(f"_ord_l.{_LOCAL}") + F.col("_ord_s._ord_offset")).cast("long").alias(out))
    if size_col:
        cols.append(F.col("_ord_s._ord_size").cast("long").alias(size_col))
    return joined.select(*cols)


def rank_rows(df: DataFrame, partition_by: list[str], rank_order: list[str],
              tie_break: list[str], want: tuple[str, ...] = ("rank",), ntiles: int = 4,
              buckets: int | None = None) -> DataFrame:
    """Window-style ranks over possibly huge partitions.

    ``rank_order`` decides ties for rank, dense_rank, percent_rank and cume_dist; ``tie_break``
    completes it to a total order for row_number and ntile. ``want`` names the columns to add among
    row_number, rank, dense_rank, ntile, percent_rank, cume_dist.
    """
    numbered = number_rows(df, partition_by, rank_order + tie_break, "_rk_rn", "_rk_m", buckets)
    out = numbered
    if {"rank", "dense_rank", "percent_rank", "cume_dist"} & set(want):
        keys = partition_by + rank_order
        ties = (numbered.groupBy(*keys)
                .agg(F.min("_rk_rn").alias("_rk_first"), F.max("_rk_rn").alias("_rk_last")))
        if "dense_rank" in want:
            ties = number_rows(ties, partition_by, rank_order, "_rk_dense", None, buckets)
        t = ties.alias("_rk_t")
        joined = numbered.alias("_rk_x").join(t, _null_safe_on("_rk_x", "_rk_t", keys))
        keep = [F.col(f"_rk_x.`{c}`") for c in numbered.columns]
        extra = [F.col(f"_rk_t.{c}") for c in ties.columns if c.startswith("_rk_") and c not in numbered.columns]
        out = joined.select(*keep, *extra)
    m = F.col("_rk_m")
    adds: dict[str, Column] = {}
    if "row_number" in want:
        adds["row_number"] = F.col("_rk_rn").cast("int")
    if "rank" in want:
        adds["rank"] = F.col("_rk_first").cast("int")
    if "dense_rank" in want:
        adds["dense_rank"] = F.col("_rk_dense").cast("int")
    if "percent_rank" in want:
        adds["percent_rank"] = F.when(m > 1, (F.col("_rk_first") - 1) / (m - 1)).otherwise(F.lit(0.0))
    if "cume_dist" in want:
        adds["cume_dist"] = F.col("_rk_last") / m
    if "ntile" in want:
        adds["ntile"] = ntile_of(F.col("_rk_rn"), m, ntiles)
    for name, expr in adds.items():
        out = out.withColumn(name, expr)
    return out.drop(*[c for c in out.columns if c.startswith("_rk_")])


def ntile_of(rn: Column, m: Column, n: int) -> Column:
    """Bucket of row ``rn`` (1-based) when ``m`` rows are cut into n buckets.

    The first ``m mod n`` buckets hold one row more than the rest, as the SQL NTILE does; with
    fewer rows than buckets each row is its own bucket.
    """
    q = F.floor(m / n).cast("long")
    r = (m % n).cast("long")
    big = r * (q + 1)
    return (F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((rn - 1 - big) / q) + 1)).cast("int")


def consecutive_ids(df: DataFrame, order_by: list[str], start_after: Column | int,
                    out: str = "new_id", buckets: int | None = None) -> DataFrame:
    """Give rows ids start_after+1, +2, ... in ``order_by`` order, without gaps.

    Independent of how the input is split into partitions: the result depends only on the order.
    """
    numbered = number_rows(df, [], order_by, out="_cid_rn", buckets=buckets)
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return numbered.withColumn(out, (base.cast("long") + F.col("_cid_rn"))).drop("_cid_rn")


def prefix_max(df: DataFrame, order_by: list[str], value: str | Column, out: str,
               partition_by: list[str] | None = None, buckets: int | None = None,
               wanted: str | None = None) -> DataFrame:
    """Add ``out`` = the largest ``value`` over all rows strictly earlier in ``order_by`` order.

    With ``partition_by`` only rows of the same partition count. With ``wanted``, a boolean column, only
    the rows where it is true are returned; all rows count. Rows are range-bucketed: each
    bucket computes its own running maximum, the maxima of whole buckets give each bucket the
    maximum of everything before it, and the two are combined.
    """
    require_checkpoint_location(df.sparkSession)
    keys = partition_by or []
    sort = [F.col(c).asc_nulls_first() for c in keys + order_by]
    value = F.col(value) if isinstance(value, str) else value
    local_w = Window.partitionBy(_BUCKET, *keys).orderBy(*sort[len(keys):]).rowsBetween(Window.unboundedPreceding, -1)
    local = (df.repartitionByRange(_bucket_count(df, buckets), *sort).withColumn(_BUCKET, F.spark_partition_id())
             .withColumn("_pm_local", F.max(value).over(local_w)))
    if wanted:
        local = local.withColumn("_pm_local", F.when(F.col(wanted), F.col("_pm_local")))
    local = materialize(local, "ordinals")
    tops = local.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_pm_top"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    tops = materialize(tops.withColumn("_pm_before", F.max("_pm_top").over(earlier)).drop("_pm_top"), "bucket-maxima")
    if wanted:
        local = local.where(wanted)
    joined = local.alias("_pm_l").join(tops.alias("_pm_t"), _null_safe_on("_pm_l", "_pm_t", keys + [_BUCKET]))
    return joined.select(*[F.col(f"_pm_l.`{c}`") for c in df.columns], F.greatest("_pm_local", "_pm_before").alias(out))
