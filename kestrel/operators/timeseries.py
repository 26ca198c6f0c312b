"""Series repair and window features over tables of many series.

Every window here is partitioned by the series key. Series are put on a regular grid
before windowing, so a window partition never holds more than (span / step) rows
however many raw readings a key receives: the size of a window partition is set by the
time span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """Of rows sharing ``keys`` keeps the first by ``arrival`` order, nulls and all.

    Runs as a hash aggregate with a partial (map-side) step, so repeated deliveries of the
    same key collapse before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in arrival]))
    return df.groupBy(*keys).agg(first.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def time_grid(df: DataFrame, keys: Sequence[str], ts: str, step: str) -> DataFrame:
    """Every point from each key's earliest to latest ``ts``, ``step`` apart (a Spark
    interval such as ``'1 hour'`` or ``'1 day'``)."""
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    points = F.sequence(F.col("_lo"), F.col("_hi"), F.expr(f"INTERVAL {step}"))
    return bounds.select(*keys, F.explode(points).alias(ts))


def series_window(keys: Sequence[str], order: str | Column) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def fill_linear(
    df: DataFrame, keys: Sequence[str], order: str, position: Column, columns: Sequence[str]
) -> DataFrame:
    """Fills nulls of ``columns`` by linear interpolation in ``position`` (elapsed time as
    a number) between the nearest known values before and after; then carries the last
    value forward and the first value backward. A column with no value in a series stays
    null. The backward search is a running frame in descending order, not a frame to the
    end of the partition, so the cost stays linear."""
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    pos = "_pos"
    out = df.withColumn(pos, position.cast("double"))
    prev_cols, next_cols = {}, {}
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).cast("double").alias("v")))
        prev_cols[f"_prev_{c}"] = F.last(known, ignorenulls=True).over(asc)
        next_cols[f"_next_{c}"] = F.last(known, ignorenulls=True).over(desc)
    out = out.withColumns(prev_cols).withColumns(next_cols)
    filled = {}
    for c in columns:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        span = n["p"] - p["p"]
        between = (n["v"] - p["v"]) / span * (F.col(pos) - p["p"]) + p["v"]
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
            .when(p.isNotNull() & n.isNotNull(), F.when(span == 0, p["v"]).otherwise(between))
            .when(p.isNotNull(), p["v"])
            .otherwise(n["v"])
        )
    return out.withColumns(filled).drop(pos, *prev_cols, *next_cols)


def carry_forward(keys: Sequence[str], order: str, col: str, default=None) -> Column:
    """The last non-null value up to each row; ``default`` before the first."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last(F.col(col), ignorenulls=True).over(w)
    return carried if default is None else F.coalesce(carried, F.lit(default))


def trailing(keys: Sequence[str], order: str, rows: int) -> Window:
    """Frame of the current row and ``rows - 1`` rows before it."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - rows, 0)


def full_frame(agg: Column, count: Column, rows: int) -> Column:
    """``agg`` only where the frame holds ``rows`` rows."""
    return F.when(count == rows, agg)


def weighted_moving_average(keys: Sequence[str], order: str, col: str, k: int = 5) -> Column:
    """Mean of the previous ``k`` values weighted 1..k (most recent heaviest); positions
    before the first row count as 0."""
    w = Window.partitionBy(*keys).orderBy(order)
    total = F.lit(0.0)
    for j in range(1, k + 1):
        total = total + F.lit(float(j)) * F.lag(F.col(col), k + 1 - j, 0.0).over(w)
    return total / F.lit(float(k * (k + 1) // 2))


def elapsed_seconds(ts: str) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts)).cast("double") / 1e6


def elapsed_days(day: str) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.datediff(F.col(day), F.lit("1970-01-01").cast("date")).cast("double")
