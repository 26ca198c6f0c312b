"""Daily store revenue: series repair, backtests, rolling statistics, year overlays,
autocorrelation and additive decomposition.

The repaired series has one row per store and calendar day between the store's first and
last submission. Each store's series is bounded by the fixed calendar span, so every
window below is partitioned by store and sorts at most a few hundred rows per store.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import timeseries as T
from kestrel.sources.tables import read_table

KEY = ["store_id"]
MAX_LAG = 40


def repair_daily_series(submissions: DataFrame) -> DataFrame:
    """Daily totals per store (sum of non-null values; null when none), on a gap-free daily
    grid, interpolated linearly in days, then filled forward and backward."""
    daily = submissions.groupBy("store_id", "sale_date").agg(F.sum("sales").alias("sales"))
    grid = T.time_grid(daily, KEY, "sale_date", "1 day")
    on_grid = grid.join(daily, ["store_id", "sale_date"], "left")
    return T.fill_linear(on_grid, KEY, "sale_date", T.elapsed_days("sale_date"), ["sales"]).select(
        "store_id", "sale_date", "sales"
    )


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales").select("store_id", "sale_date", "sales")


def sales_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repaired daily revenue series per store."""
    return repair_daily_series(_submissions(spark, data_dir))


def _indexed(series: DataFrame) -> DataFrame:
    """Adds the 0-based position ``t`` and length ``n`` of each store's series."""
    w = Window.partitionBy(*KEY).orderBy("sale_date")
    return series.withColumn("t", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))


def wma_backtest(series: DataFrame, horizon: int = 60, k: int = 5) -> DataFrame:
    """Errors of the weighted moving average forecast on the last min(horizon, n - 1) days.
    A store with a single day has no such days and no errors."""
    known = series.groupBy(*KEY).agg(F.count("sales").alias("_k")).where("_k > 0").select(*KEY)
    s = _indexed(series.join(known, KEY, "left_semi"))
    s = s.withColumn("forecast", T.weighted_moving_average(KEY, "sale_date", "sales", k))
    tested = F.col("t") >= F.col("n") - F.least(F.lit(horizon), F.col("n") - 1)
    e = F.when(tested, F.col("sales") - F.col("forecast"))
    return s.groupBy(*KEY).agg(
        F.count_if(tested).cast("bigint").alias("n_days"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col("sales") > 1, F.abs(e) / F.col("sales")))).alias("mape"),
    )


def sales_wma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day weighted moving average forecast scored on each store's last 60 days."""
    return wma_backtest(sales_series_repair(spark, data_dir))


def sales_rolling_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 30-day rolling mean and sample deviation; null unless the frame is full."""
    series = sales_series_repair(spark, data_dir)
    w = Window.partitionBy(*KEY).orderBy("sale_date").rowsBetween(-15, 14)
    full = F.count(F.lit(1)).over(w) == 30
    return series.select(
        "store_id",
        "sale_date",
        "sales",
        F.when(full, F.avg("sales").over(w)).alias("roll_mean"),
        F.when(full, F.stddev_samp("sales").over(w)).alias("roll_std"),
    )


def sales_year_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's first two calendar years side by side by day position within the year."""
    series = sales_series_repair(spark, data_dir).withColumn("year", F.year("sale_date"))
    years = series.select(*KEY, "year").distinct()
    wy = Window.partitionBy(*KEY).orderBy("year")
    first_two = years.withColumn("yr", F.row_number().over(wy)).where("yr <= 2")
    two = first_two.groupBy(*KEY).agg(F.count(F.lit(1)).alias("ny")).where("ny = 2").select(*KEY)
    s = series.join(first_two, [*KEY, "year"]).join(two, KEY, "left_semi")
    s = s.withColumn("position", F.row_number().over(Window.partitionBy(*KEY, "year").orderBy("sale_date")).cast("int"))
    y1 = s.where("yr = 1").select(*KEY, "position", F.col("year").cast("int").alias("year1"), F.col("sales").alias("value1"))
    y2 = s.where("yr = 2").select(*KEY, "position", F.col("year").cast("int").alias("year2"), F.col("sales").alias("value2"))
    years_wide = first_two.groupBy(*KEY).agg(
        F.max(F.when(F.col("yr") == 1, F.col("year"))).cast("int").alias("y1"),
        F.max(F.when(F.col("yr") == 2, F.col("year"))).cast("int").alias("y2"),
    )
    both = y1.join(y2, [*KEY, "position"], "full_outer").join(years_wide, KEY)
    return both.select(
        "store_id",
        "position",
        F.coalesce("year1", "y1").alias("year1"),
        "value1",
        F.coalesce("year2", "y2").alias("year2"),
        "value2",
    )


def autocorrelation(series: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """ACF per store to lag min(max_lag, n - 1) about the whole-series mean, with Bartlett
    bands. Lagged products come from ``lead`` over one sorted window per store."""
    w_all = Window.partitionBy(*KEY)
    w = Window.partitionBy(*KEY).orderBy("sale_date")
    centred = series.withColumn("_d", F.col("sales") - F.avg("sales").over(w_all))
    prods = centred.select(
        *KEY,
        F.count(F.lit(1)).over(w_all).alias("n"),
        *[(F.col("_d") * F.lead("_d", k).over(w)).alias(f"p{k}") for k in range(max_lag + 1)],
    )
    sums = prods.groupBy(*KEY).agg(F.first("n").alias("n"), *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)])
    long = sums.select(
        *KEY, "n", F.posexplode(F.array(*[F.col(f"s{k}") for k in range(max_lag + 1)])).alias("lag", "s"), F.col("s0").alias("s0")
    ).where(F.col("lag") <= F.col("n") - 1)
    acf = long.withColumn("acf", F.when(F.col("s0") != 0, F.coalesce(F.col("s"), F.lit(0.0)) / F.col("s0")))
    wl = Window.partitionBy(*KEY).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))).over(wl)
    band = F.when(F.col("lag") >= 1, 1.96 * F.sqrt((1 + 2 * F.coalesce(sq, F.lit(0.0))) / F.col("n")))
    return acf.select(*KEY, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"))


def sales_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF to lag 40 with Bartlett bands for each store's repaired series."""
    return autocorrelation(sales_series_repair(spark, data_dir))


def _durbin_levinson(pdf: pd.DataFrame) -> pd.DataFrame:
    """PACF of one store from its ACF by the Durbin-Levinson recursion."""
    pdf = pdf.sort_values("lag")
    r = pdf["acf"].to_numpy(dtype=float)
    lags = pdf["lag"].to_numpy()
    out = np.full(len(r), np.nan)
    if len(r) and not np.isnan(r).any():
        out[0] = 1.0
        phi = np.zeros(0)
        for k in range(1, len(r)):
            if k == 1:
                a = r[1]
            else:
                den = 1.0 - np.dot(phi, r[1:k])
                a = (r[k] - np.dot(phi, r[k - 1 : 0 : -1])) / den if den != 0 else np.nan
            phi = np.append(phi - a * phi[::-1], a)
            out[k] = a
    return pd.DataFrame({"store_id": pdf["store_id"].to_numpy(), "lag": lags.astype("int32"), "pacf": out})


def sales_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """PACF to lag 40 per store by the unadjusted Yule-Walker equations. The recursion runs
    per store on its 41 autocorrelations (a bounded group), in Arrow batches."""
    acf = autocorrelation(sales_series_repair(spark, data_dir)).select("store_id", "lag", "acf")
    return acf.groupBy("store_id").applyInPandas(_durbin_levinson, "store_id string, lag int, pacf double")


def decompose(series: DataFrame, period: int = 7, min_length: int = 14) -> DataFrame:
    """Additive decomposition: centred moving-average trend with both ends extended by
    least-squares lines through the nearest ``period`` defined trend values, phase means
    of the detrended series centred to sum 0, and the residual. Every statistic is a window
    over the store's own partition, so the plan shuffles once."""
    half = period // 2
    s = _indexed(series).where(F.col("n") >= min_length)
    w = Window.partitionBy(*KEY).orderBy("t")
    centred = w.rowsBetween(-half, half)
    whole = Window.partitionBy(*KEY)
    s = s.withColumn("_ma", F.when(F.count(F.lit(1)).over(centred) == period, F.avg("sales").over(centred)))
    t, n = F.col("t"), F.col("n")
    head = (t >= half) & (t < half + period)
    tail = (t <= n - 1 - half) & (t > n - 1 - half - period)
    tt = t.cast("double")
    s = s.select(
        "*",
        F.regr_slope(F.when(head, F.col("_ma")), F.when(head, tt)).over(whole).alias("_hs"),
        F.regr_intercept(F.when(head, F.col("_ma")), F.when(head, tt)).over(whole).alias("_hi"),
        F.regr_slope(F.when(tail, F.col("_ma")), F.when(tail, tt)).over(whole).alias("_ts"),
        F.regr_intercept(F.when(tail, F.col("_ma")), F.when(tail, tt)).over(whole).alias("_ti"),
    )
    trend = (
        F.when(t < half, F.col("_hi") + F.col("_hs") * tt)
        .when(t > n - 1 - half, F.col("_ti") + F.col("_ts") * tt)
        .otherwise(F.col("_ma"))
    )
    s = s.withColumn("trend", trend).withColumn("_d", F.col("sales") - F.col("trend")).withColumn("_ph", t % period)
    phase_means = [F.avg(F.when(F.col("_ph") == p, F.col("_d"))).over(whole) for p in range(period)]
    s = s.select("*", *[m.alias(f"_pm{p}") for p, m in enumerate(phase_means)])
    grand = sum((F.col(f"_pm{p}") for p in range(period)), F.lit(0.0)) / period
    own = F.element_at(F.array(*[F.col(f"_pm{p}") for p in range(period)]), (F.col("_ph") + 1).cast("int"))
    s = s.withColumn("seasonal", own - grand)
    return s.select(
        "store_id",
        "sale_date",
        F.col("sales").alias("observed"),
        "trend",
        "seasonal",
        (F.col("sales") - F.col("trend") - F.col("seasonal")).alias("resid"),
    )


def sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly season and residual of each store's repaired daily revenue."""
    return decompose(sales_series_repair(spark, data_dir))
