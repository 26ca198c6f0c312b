"""Exact ranks over large groups without sending a group to one task.

A row's rank inside its group is the number of group rows in earlier buckets plus its
position inside its own bucket. Buckets are any coarse, order-preserving function of the
sort key (the high bits of a hash, an hour, a value range). Per-bucket counts form a small
table whose running sums give each bucket's offset; the window that numbers rows is
partitioned by (group, bucket), so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize

HASH_BUCKET_SHIFT = 52  # 4,096 buckets over the signed 64-bit hash range


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A deterministic 64-bit draw for each row from the seed and the row's values."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def hash_bucket(h: Column, shift: int = HASH_BUCKET_SHIFT) -> Column:
    """Order-preserving coarse bucket of a 64-bit hash."""
    return F.shiftright(h, shift)


def bucketed_rank(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    rank_col: str = "rank",
    total_col: str | None = None,
) -> DataFrame:
    """Adds ``rank_col`` (1-based, exact, ties broken by ``order``) within ``keys``.

    ``bucket`` must be non-decreasing along ``order``. Optionally adds the group size as
    ``total_col``.
    """
    b = "_bucket"
    with_b = df.withColumn(b, bucket)
    counts = with_b.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        b,
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy(*keys)).alias(total_col)] if total_col else []),
    )
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    ranked = with_b.join(offsets, [*keys, b], "inner")
    return ranked.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner)).drop(b, "_offset")


def ordered_split(df: DataFrame, order_col: str, shares: Sequence[tuple[str, float]], partitions: int = 64) -> DataFrame:
    """Adds ``split``: rows in ``order_col`` order, the first floor(c1 * n) rows to the
    first name, up to floor(c2 * n) to the second, and so on (cumulative shares; the last
    name takes the rest). Range partitioning gives an order-preserving bucket, which is
    checkpointed so that every use sees the same buckets."""
    bucketed = df.repartitionByRange(partitions, order_col).withColumn("_b", F.spark_partition_id()).transform(materialize)
    ranked = bucketed_rank(bucketed.withColumn("_all", F.lit(0)), ["_all"], F.col("_b"), [F.col(order_col)], rank_col="_pos", total_col="_n")
    cum = 0.0
    expr = None
    for name, share in shares[:-1]:
        cum += share
        cond = F.col("_pos") <= F.floor(F.col("_n") * F.lit(round(cum, 12)))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = expr.otherwise(shares[-1][0]) if expr is not None else F.lit(shares[-1][0])
    return ranked.withColumn("split", expr).drop("_b", "_all", "_pos", "_n")


def bucketed_running_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str], descending: bool = True, buckets: int = 256
) -> DataFrame:
    """Adds ``cum_<col>``: the sum of ``col`` over rows of the group at or before each row in
    ``order_col`` order (rows must be unique in ``order_col`` within a group). Equal-width
    buckets between the group's approximate 1st and 99th percentiles give ordered buckets
    (values outside go to the end buckets); bucket totals give offsets from a small
    table; running sums run inside (group, bucket) partitions, so no window holds a whole
    group."""
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.percentile_approx(order_col, [0.01, 0.99], 10_000).alias("_bounds"))
    bounds = bounds.select(*keys, F.col("_bounds")[0].alias("_blo"), F.col("_bounds")[1].alias("_bhi"))
    v, lo, hi = F.col(order_col), F.col("_blo"), F.col("_bhi")
    inside = F.width_bucket(v, lo, hi, F.lit(buckets - 2))
    b = F.when(lo >= hi, F.when(v < lo, 0).when(v > hi, 2).otherwise(1)).otherwise(inside)
    with_b = df.join(bounds, keys).withColumn("_bk", -b if descending else b).drop("_blo", "_bhi")
    totals = with_b.groupBy(*keys, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    w_off = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in cols])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*keys, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_b.join(offsets, [*keys, "_bk"])
    out = joined.select("*", *[(F.col(f"_o_{c}") + F.sum(c).over(w_in)).alias(f"cum_{c}") for c in cols])
    return out.drop("_bk", *[f"_o_{c}" for c in cols])
