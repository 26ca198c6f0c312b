"""Daily price bars per ticker: bar-rule validation, indicators, return distribution,
model sequences and a weighted-average backtest with a deployment gate.

Each ticker's history is bounded by the fixed calendar span, so windows partitioned by
ticker sort at most a few hundred bars; the number of tickers is what grows with data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table, require_columns

KEY = ["ticker"]
REQUIRED = ["date", "ticker", "open", "high", "low", "close", "volume"]
ANNUALISE = math.sqrt(252) * 100


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_table(spark, data_dir, "price_bars"), REQUIRED + ["bar_id"])


def latest_bar_per_date(bars: DataFrame) -> DataFrame:
    """Of bars sharing (ticker, date), the one with the largest bar_id."""
    others = [c for c in bars.columns if c not in ("ticker", "date")]
    row = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("bar_id"))
    return bars.groupBy("ticker", "date").agg(row.alias("_r")).select("ticker", "date", *[F.col(f"_r.{c}").alias(c) for c in others])


def ohlc_validation(bars: DataFrame) -> DataFrame:
    """Failing rows per ticker for the six bar rules, in arrival (bar_id) order. A null in a
    compared value fails; open is not checked."""
    w = Window.partitionBy(*KEY).orderBy("bar_id")
    prev_date = F.lag("date").over(w)
    flagged = bars.select(
        "ticker",
        "date",
        (~F.coalesce(F.col("high") >= F.col("low"), F.lit(False))).alias("r1"),
        (~F.coalesce(F.col("high") >= F.col("close"), F.lit(False))).alias("r2"),
        (~F.coalesce(F.col("low") <= F.col("close"), F.lit(False))).alias("r3"),
        (~F.coalesce(F.col("volume") > 0, F.lit(False))).alias("r4"),
        (prev_date.isNotNull() & ~F.coalesce(F.col("date") > prev_date, F.lit(False))).alias("r5"),
    )
    agg = flagged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(r)).alias(r) for r in ["r1", "r2", "r3", "r4", "r5"]],
        F.count_distinct("date").alias("_dates"),
    )
    dup = F.col("n_rows") - F.col("_dates")
    names = ["high_ge_low", "high_ge_close", "low_le_close", "volume_positive", "dates_ascending"]
    out = agg.select(
        "ticker",
        F.col("n_rows").cast("bigint"),
        *[F.col(r).cast("bigint").alias(n) for r, n in zip(["r1", "r2", "r3", "r4", "r5"], names)],
        dup.cast("bigint").alias("dates_unique"),
    )
    return out.withColumn("passed", sum((F.col(c) for c in names + ["dates_unique"]), F.lit(0)) == 0)


def price_ohlc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-rule failures per ticker on raw bars."""
    return ohlc_validation(raw_bars(spark, data_dir))


def indicators(bars: DataFrame) -> DataFrame:
    """Returns, 20/60-bar moving averages, 20/30/60-bar annualised volatility and a rebased
    index per ticker and date. Close is carried forward over nulls for the calculations; a
    statistic is null unless its whole frame exists with values."""
    kept = latest_bar_per_date(bars)
    w = Window.partitionBy(*KEY).orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    s = kept.withColumn("_c", F.last("close", ignorenulls=True).over(run))
    prev = F.lag("_c").over(w)
    s = s.withColumn("ret", F.when(prev != 0, F.col("_c") / prev - 1))
    out = {}
    for k in (20, 60):
        frame = w.rowsBetween(1 - k, 0)
        out[f"ma_{k}"] = F.when(F.count("_c").over(frame) == k, F.avg("_c").over(frame))
    for k in (20, 30, 60):
        frame = w.rowsBetween(1 - k, 0)
        out[f"vol_{k}"] = F.when(F.count("ret").over(frame) == k, F.stddev_samp("ret").over(frame) * ANNUALISE)
    first_close = F.first("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out["rebased"] = 100 * F.col("_c") / first_close
    s = s.withColumns(out)
    return s.select("ticker", "date", "close", "ret", "ma_20", "ma_60", "vol_20", "vol_30", "vol_60", "rebased")


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily indicators per ticker from raw bars."""
    return indicators(raw_bars(spark, data_dir))


def return_moments(ind: DataFrame) -> DataFrame:
    """Mean, population skewness and excess kurtosis of non-null returns per ticker, from
    central moments about the ticker's mean."""
    r = ind.where(F.col("ret").isNotNull())
    r = r.withColumn("_d", F.col("ret") - F.avg("ret").over(Window.partitionBy(*KEY)))
    agg = r.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ret").alias("mean"),
        F.avg(F.pow("_d", 2)).alias("m2"),
        F.avg(F.pow("_d", 3)).alias("m3"),
        F.avg(F.pow("_d", 4)).alias("m4"),
    )
    ok = F.col("m2") != 0
    return agg.select(
        "ticker",
        F.col("n").cast("bigint"),
        "mean",
        F.when(ok, F.col("m3") / F.pow("m2", 1.5)).alias("skewness"),
        F.when(ok, F.col("m4") / (F.col("m2") * F.col("m2")) - 3).alias("excess_kurtosis"),
    )


def price_return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution moments per ticker."""
    return return_moments(price_indicators(spark, data_dir))


def histogram(values: DataFrame, keys: list[str], value: str, bins: int, with_width: bool = False) -> DataFrame:
    """Equal-width histogram per group over [min, max] (widened by 0.5 each side when
    equal), last bin closed; every bin present, empty bins with count 0. With
    ``with_width`` the bin width is kept as ``bin_width``."""
    v = values.where(F.col(value).isNotNull())
    rng = v.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    rng = rng.select(
        *keys,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int")
    counts = v.join(rng, keys).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys,
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *([F.col("_w").alias("bin_width")] if with_width else []),
    )


def price_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin histogram of daily returns per ticker."""
    return histogram(price_indicators(spark, data_dir), KEY, "ret", 60)


def _minmax_by_train(df: DataFrame, cols: list[str], in_train) -> DataFrame:
    """Scales each column to [0, 1] by its min and max over training rows of the ticker
    (range 0 counts as 1; later values are not clipped); keeps ``<col>_lo`` and
    ``<col>_rng`` for mapping back."""
    whole = Window.partitionBy(*KEY)
    out = {}
    for c in cols:
        out[f"{c}_lo"] = F.min(F.when(in_train, F.col(c))).over(whole)
        hi = F.max(F.when(in_train, F.col(c))).over(whole)
        rng = hi - F.col(f"{c}_lo")
        out[f"{c}_rng"] = F.when(rng == 0, F.lit(1.0)).otherwise(rng)
    df = df.withColumns({k: v for k, v in out.items() if k.endswith("_lo")})
    df = df.withColumns({k: v for k, v in out.items() if k.endswith("_rng")})
    return df.withColumns({f"{c}_s": (F.col(c) - F.col(f"{c}_lo")) / F.col(f"{c}_rng") for c in cols})


def sequences(ind_with_volume: DataFrame, window: int = 20, train_share: float = 0.8, keep_scale: bool = False) -> DataFrame:
    """Windows of the previous ``window`` rows of scaled [close, ret, volume], oldest first,
    with the next scaled close as target and a train/test flag by position."""
    s = ind_with_volume.where(F.col("close").isNotNull() & F.col("ret").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("date")
    s = s.withColumn("t", F.row_number().over(w) - 1).withColumn("m", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    cut = F.floor(F.col("m") * train_share)
    s = _minmax_by_train(s.withColumn("volume", F.col("volume").cast("double")), ["close", "ret", "volume"], F.col("t") < cut)
    step = F.array(F.col("close_s"), F.col("ret_s"), F.col("volume_s"))
    s = s.withColumn("window", F.collect_list(step).over(w.rowsBetween(-window, -1)))
    return s.where(F.col("t") >= window).select(
        "ticker",
        "date",
        "window",
        F.col("close_s").alias("target"),
        F.when(F.col("t") < cut, "train").otherwise("test").alias("split"),
        *(["close_lo", "close_rng"] if keep_scale else []),
    )


def price_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar windows of scaled close, return and volume with the next scaled close."""
    bars = raw_bars(spark, data_dir)
    return sequence_table(bars)


def sequence_table(bars: DataFrame, keep_scale: bool = False) -> DataFrame:
    ind = indicators(bars)
    vol = latest_bar_per_date(bars).select("ticker", "date", "volume")
    return sequences(ind.join(vol, ["ticker", "date"]), keep_scale=keep_scale)


def wma_backtest(bars: DataFrame, k: int = 5, train_share: float = 0.8) -> DataFrame:
    """Backtest of the weighted average of the last ``k`` scaled closes (weights 1..k) on
    the bars after the training share, with error metrics, directional accuracy and a gate."""
    kept = latest_bar_per_date(bars.where(F.col("close").isNotNull()))
    w = Window.partitionBy(*KEY).orderBy("date")
    s = kept.withColumn("t", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    n_train = F.floor(F.col("n") * train_share)
    whole = Window.partitionBy(*KEY)
    lo = F.min(F.when(F.col("t") < n_train, F.col("close"))).over(whole)
    hi = F.max(F.when(F.col("t") < n_train, F.col("close"))).over(whole)
    s = s.withColumn("_lo", lo).withColumn("_rng", F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo))
    s = s.withColumn("_s", (F.col("close") - F.col("_lo")) / F.col("_rng"))
    f = F.lit(0.0)
    for j in range(1, k + 1):
        f = f + F.lit(float(j)) * F.lag("_s", k + 1 - j, 0.0).over(w)
    s = s.withColumn("forecast", f / F.lit(float(k * (k + 1) // 2)) * F.col("_rng") + F.col("_lo"))
    tgt = s.where(F.col("t") >= n_train + 1)
    dir_ok = (F.signum(F.col("forecast") - F.lag("forecast").over(w)) == F.signum(F.col("close") - F.lag("close").over(w))).cast("double")
    tgt = tgt.withColumn("_dir", dir_ok)
    e = F.col("close") - F.col("forecast")
    agg = tgt.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_targets"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (100 * F.avg(F.abs(e) / (F.abs(F.col("close")) + 1e-8))).alias("mape"),
        (100 * F.avg("_dir")).alias("directional_accuracy"),
    )
    gate = F.when(F.col("mape") < 2, "deploy").when(F.col("mape") < 5, "supplementary").otherwise("reject")
    return agg.withColumn("gate", gate)


def price_wma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-average close forecast backtest per ticker with a deployment gate."""
    return wma_backtest(raw_bars(spark, data_dir))


def price_backtest_job(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Loads bars with their required columns, validates them and backtests; returns the
    per-ticker rule failures and the backtest."""
    bars = raw_bars(spark, data_dir)
    return ohlc_validation(bars), wma_backtest(bars)
