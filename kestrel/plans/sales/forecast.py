"""Per-store forecasting and stationarity diagnostics on repaired daily revenue.

Each store's series is bounded by the calendar span, so every store is one group of a
grouped pandas function; stores are spread over tasks by the shuffle on store_id. Fits
use NumPy least squares:

* ``arima``: ARIMA(2,1,2) by exact maximum likelihood; a Kalman filter gives the likelihood
  of the differenced series.
* ``sarima``: SARIMA(1,1,1)(1,1,1) with period 7 by conditional least squares on the regular
  and seasonal difference; the lag-8 terms follow from those at lags 1 and 7.
* ``additive``: piecewise-linear trend with 25 candidate changepoints in the first 80% of
  the training span plus weekly (order 3) and yearly (order 10) Fourier terms. Changes of the
  trend have a Laplace prior of scale 0.05, which leaves most of them at exactly 0.

Forecasts are multi-step over the hold-out and floored at 0. A store whose fit fails
gets status 'failed' and null forecasts instead of failing the job.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.sales import sales_series_repair

HOLDOUT = 60
FUTURE = 30  # days after the last one
NORMAL_95 = 1.96  # standard deviations on either side that hold 95% of a normal distribution
MIN_DAYS = 120
MODELS = ["arima", "sarima", "additive"]
FORECAST_SCHEMA = "store_id string, model string, sale_date date, actual double, forecast double, status string"


def least_squares(errors: Callable[[np.ndarray], np.ndarray], free: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Parameters with the least sum of squared errors, by damped Gauss-Newton steps.
    ``errors`` takes one set of parameters per column and returns one column for each."""
    damping, step, eye = 1e-2, 1e-5, np.eye(len(free))
    current = errors(free[:, None])[:, 0]
    for _ in range(rounds):
        slope = (errors(free[:, None] + step * eye) - current[:, None]) / step
        gram = slope.T @ slope
        while damping < 1e8:
            move = np.linalg.solve(gram + damping * np.diag(np.diag(gram) + 1e-9), -slope.T @ current)
            tried = errors((free + move)[:, None])[:, 0]
            if tried @ tried < current @ current:
                break
            damping *= 10
        else:
            break
        free, current, damping = free + move, tried, damping / 10
        if np.abs(move).max() < 1e-5:
            break
    return free


def arma_coefficients(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two AR and two MA coefficients per column, stationary and invertible for any input:
    the inputs are partial autocorrelations squeezed into (-0.99, 0.99)."""
    r = 0.99 * np.tanh(free)
    return np.array([r[0] * (1 - r[1]), r[1]]), -np.array([r[2] * (1 - r[3]), r[3]])


def invert_lags(x: np.ndarray, first: np.ndarray, second: np.ndarray | float = 0.0, lag: int = 1) -> np.ndarray:
    """The e with e[t] + first e[t - lag] + second e[t - 2 lag] = x[t] and zeros before the
    series; one column per coefficient. Multiplying both sides by the same polynomial with the
    sign of ``first`` turned leaves a polynomial of twice the lag, so a series of n values takes
    log2(n) steps over whole columns and no loop over time."""
    first, second = np.reshape(first, (-1, 1)), np.reshape(second, (-1, 1))
    e = np.ascontiguousarray(np.broadcast_to(x.T, (len(first), len(x))))  # whole series side by side in memory
    while lag < len(x):
        turned = e.copy()
        turned[:, lag:] -= first * e[:, :-lag]
        turned[:, 2 * lag :] += second * e[:, : -2 * lag]
        e, first, second, lag = turned, 2 * second - first**2, second**2, 2 * lag
    return e.T


def filter_arma(w: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kalman filter of an ARMA(2,2) series, one model per column of ``ar`` and ``ma``:
    one-step errors and their variances (time x models), the state after the last value, and
    the transition matrices. Variances are relative to that of the innovations.

    Given what went before the series, the innovations follow by inverting the moving average.
    That past reaches the series through two numbers only, so the filter's errors are those of
    a regression on two columns that learns from one value after the other: running sums."""
    models = ar.shape[1]
    move = np.zeros((models, 3, 3))
    move[:, 0, 0], move[:, 1, 0], move[:, 0, 1], move[:, 1, 2] = ar[0], ar[1], 1.0, 1.0
    shock = np.stack([np.ones(models), ma[0], ma[1]], axis=1)
    noise = shock[:, :, None] * shock[:, None, :]
    # The stationary variance P = T P T' + R R' of the first state.
    squared = np.einsum("mij,mkl->mikjl", move, move).reshape(models, 9, 9)
    spread = np.linalg.solve(np.eye(9) - squared, noise.reshape(models, 9, 1)).reshape(models, 3, 3)
    past = spread - noise
    scale = np.sqrt(np.maximum(past[:, 0, 0], 1e-12))
    shared = past[:, 1, 0] / scale
    own = np.sqrt(np.maximum(past[:, 1, 1] - shared**2, 0.0))
    known, start = np.repeat(w[:, None], models, axis=1), np.zeros((len(w), models))
    known[1:] -= ar[0] * w[:-1, None]
    known[2:] -= ar[1] * w[:-2, None]
    start[0] = 1.0
    solved = invert_lags(np.hstack([known, start]), np.tile(ma[0], 2), np.tile(ma[1], 2)).T
    z, echo = solved[:models], solved[models:]
    u, v = scale[:, None] * echo, np.zeros_like(echo)
    u[:, 1:] += shared[:, None] * echo[:, :-1]
    v[:, 1:] = own[:, None] * echo[:, :-1]
    sums = np.zeros((5, models, len(w) + 1))
    np.cumsum([u * u, u * v, v * v, u * z, v * z], axis=2, out=sums[:, :, 1:])
    uu, uv, vv, uz, vz = sums
    uu, vv = uu + 1, vv + 1
    size = uu * vv - uv**2
    first, second = (vv * uz - uv * vz) / size, (uu * vz - uv * uz) / size
    errors = z - u * first[:, :-1] - v * second[:, :-1]
    variances = size[:, 1:] / size[:, :-1]
    e = z - u * first[:, -1:] - v * second[:, -1:]  # innovations, given the whole series
    state = np.zeros((models, 3))
    state[:, 0] = ar[0] * w[-1] + ar[1] * w[-2] + ma[0] * e[:, -1] + ma[1] * e[:, -2]
    state[:, 1] = ar[1] * w[-1] + ma[1] * e[:, -1]
    return errors.T, variances.T, state, move


def fit_arma(w: np.ndarray) -> np.ndarray:
    """Free parameters of the ARMA(2,2) model of highest exact likelihood. The scaled errors'
    sum of squares is a monotone function of the likelihood with its variance solved for."""

    def errors(free: np.ndarray) -> np.ndarray:
        missed, variances, _, _ = filter_arma(w, *arma_coefficients(free))
        return missed / np.sqrt(variances) * np.exp(np.log(variances).mean(axis=0) / 2)

    starts = [np.array([0.1, 0.1, 0.3, 0.1]), np.array([0.8, -0.3, -0.3, 0.1])]
    fits = [least_squares(errors, start) for start in starts]
    return min(fits, key=lambda free: (errors(free[:, None]) ** 2).sum())


def _forecast_arma(w: np.ndarray, e: np.ndarray, phi, theta, ar, ma, steps: int) -> np.ndarray:
    w_ext = list(w)
    e_ext = list(e)
    for _ in range(steps):
        t = len(w_ext)
        val = sum(p * w_ext[t - k] for p, k in zip(phi, ar)) + sum(q * e_ext[t - k] for q, k in zip(theta, ma))
        w_ext.append(val)
        e_ext.append(0.0)
    return np.asarray(w_ext[len(w) :])


def forecast_arima(y: np.ndarray, steps: int) -> np.ndarray:
    w = np.diff(y)
    _, _, state, move = filter_arma(w, *arma_coefficients(fit_arma(w)[:, None]))
    changes, state = [], state[0]
    for _ in range(steps):
        changes.append(state[0])
        state = move[0] @ state
    return y[-1] + np.cumsum(changes)


def seasonal_innovations(w: np.ndarray, params: np.ndarray, period: int) -> np.ndarray:
    """Innovations e of (1 - a B)(1 - A B^s) w = (1 + m B)(1 + M B^s) e, with zeros before the
    series; one column per column (a, A, m, M) of ``params``."""
    a, sa, m, sm = params
    pad = period + 1
    x = np.concatenate([np.zeros(pad), w])[:, None]
    known = x[pad:] - a * x[pad - 1 : -1] - sa * x[1:-period] + a * sa * x[:-pad]
    return invert_lags(invert_lags(known, m), sm, lag=period)


def fit_seasonal(w: np.ndarray, period: int) -> np.ndarray:
    """(a, A, m, M) with the least sum of squared innovations. Coefficients stay inside
    (-0.98, 0.98), where the model is stationary and invertible."""

    def bounded(free: np.ndarray) -> np.ndarray:
        return 0.98 * np.tanh(free)

    return bounded(least_squares(lambda free: seasonal_innovations(w, bounded(free), period)[period + 1 :], np.array([0.1, 0.1, -0.4, -0.4])))


def forecast_sarima(y: np.ndarray, steps: int, period: int = 7) -> np.ndarray:
    w = y[period + 1 :] - y[period:-1] - y[1:-period] + y[: -period - 1]
    a, sa, m, sm = params = fit_seasonal(w, period)
    e = seasonal_innovations(w, params[:, None], period)[:, 0]
    lags = [1, period, period + 1]
    w_hat = _forecast_arma(w, e, [a, sa, -a * sa], [m, sm, m * sm], lags, lags, steps)
    hist = list(y)
    for v in w_hat:
        hist.append(v + hist[-1] + hist[-period] - hist[-period - 1])
    return np.asarray(hist[len(y) :])


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        cols += [np.sin(2 * math.pi * k * t_days / period), np.cos(2 * math.pi * k * t_days / period)]
    return np.column_stack(cols)


def lasso(gram: np.ndarray, target: np.ndarray, least: float, x: np.ndarray) -> np.ndarray:
    """The x with the least x'Gx / 2 - t'x + least * sum |x|, from a first guess. Coefficients
    enter one at a time where the slope is steepest, and leave where they would change sign; in
    between the others are solved for at once."""
    x, sign = x.copy(), np.sign(x)
    for _ in range(100 * len(x)):
        used = np.flatnonzero(sign)
        goal = np.zeros(len(x))
        goal[used] = np.linalg.solve(gram[np.ix_(used, used)], target[used] - least * sign[used])
        turning = used[goal[used] * sign[used] < 0]
        if len(turning):
            steps = x[turning] / (x[turning] - goal[turning])
            x += steps.min() * (goal - x)
            gone = turning[steps.argmin()]
            x[gone] = sign[gone] = 0.0
            continue
        x = goal
        slope = np.where(sign == 0, target - gram @ x, 0.0)
        steepest = np.abs(slope).argmax()
        if abs(slope[steepest]) <= least * (1 + 1e-9):
            break
        sign[steepest] = np.sign(slope[steepest])
    return x


def trend_changes(hinges: np.ndarray, others: np.ndarray, ridge: np.ndarray, y: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Most likely coefficients of ``hinges``, under a Laplace prior of scale ``prior``, and of
    the other columns, under normal priors of precision ``ridge``.

    The others are solved for in closed form, which leaves a small lasso problem, solved
    exactly at 0 for most hinges. The noise variance is refitted in between."""
    changes, variance = np.zeros(hinges.shape[1]), float(np.var(y)) or 1.0
    for _ in range(8):
        solved = np.linalg.solve(others.T @ others + variance * np.diag(ridge), np.column_stack([others.T @ hinges, others.T @ y]))
        rest = np.column_stack([hinges, y]) - others @ solved
        gram, target = hinges.T @ rest[:, :-1], hinges.T @ rest[:, -1]
        changes = lasso(gram, target, variance / prior, changes)
        left = rest[:, -1] - rest[:, :-1] @ changes
        updated = max(float(left @ left) / len(y), 1e-10)
        if abs(updated - variance) < 1e-3 * variance:
            break
        variance = updated
    return changes, solved[:, -1] - solved[:, :-1] @ changes


def forecast_additive(y: np.ndarray, steps: int, n_changepoints: int = 25, prior: float = 0.05) -> np.ndarray:
    n = len(y)
    days = np.arange(n + steps, dtype=float)
    s = days / max(n - 1, 1)
    scale = max(np.max(np.abs(y)), 1.0)
    hinges = np.maximum(s[:, None] - np.linspace(0, 0.8, n_changepoints + 2)[1:-1], 0.0)
    waves = np.column_stack([_fourier(days, 7.0, 3), _fourier(days, 365.25, 10)])
    others = np.column_stack([np.ones(n + steps), s, waves])
    ridge = np.concatenate([[1e-6, 1e-6], np.full(waves.shape[1], 1 / 10.0**2)])
    changes, rest = trend_changes(hinges[:n], others[:n], ridge, y / scale, prior)
    return (hinges[n:] @ changes + others[n:] @ rest) * scale


FORECASTERS = {"arima": forecast_arima, "sarima": forecast_sarima, "additive": forecast_additive}


def fitted_forecast(name: str, y: np.ndarray, steps: int) -> np.ndarray | None:
    """Forecasts of the named model, floored at 0, or None if it can't be fitted."""
    try:
        forecast = FORECASTERS[name](y, steps)
    except (np.linalg.LinAlgError, ValueError):
        return None
    return np.maximum(forecast, 0.0) if np.all(np.isfinite(forecast)) else None


def _store_forecasts(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("sale_date")
    y, held = pdf["sales"].to_numpy(dtype=float), pdf.tail(HOLDOUT)
    frames = []
    for name in MODELS:
        forecast = fitted_forecast(name, y[:-HOLDOUT], HOLDOUT)
        frames.append(pd.DataFrame({
            "store_id": held["store_id"], "model": name, "sale_date": held["sale_date"], "actual": held["sales"],
            "forecast": np.nan if forecast is None else forecast, "status": "failed" if forecast is None else "ok",
        }))
    return pd.concat(frames, ignore_index=True)


def _store_intervals(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hold-out and future forecasts of one store, with the hold-out's root mean square error."""
    pdf = pdf.sort_values("sale_date")
    y, held = pdf["sales"].to_numpy(dtype=float), pdf.tail(HOLDOUT)
    ahead = [held["sale_date"].iloc[-1] + datetime.timedelta(days=d) for d in range(1, FUTURE + 1)]
    frames = []
    for name in MODELS:
        tested, future = fitted_forecast(name, y[:-HOLDOUT], HOLDOUT), fitted_forecast(name, y, FUTURE)
        if tested is not None and future is not None:
            frames.append(pd.DataFrame({
                "store_id": pdf["store_id"].iloc[0],
                "model": name,
                "sale_date": [*held["sale_date"], *ahead],
                "period": ["holdout"] * HOLDOUT + ["future"] * FUTURE,
                "actual": [*held["sales"], *[np.nan] * FUTURE],
                "forecast": np.concatenate([tested, future]),
                "error": math.sqrt(np.mean((held["sales"].to_numpy() - tested) ** 2)),
            }))
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["store_id", "model", "sale_date", "period", "actual", "forecast", "error"])


def forecast_series(series: DataFrame) -> DataFrame:
    """Series of stores with at least 120 days and a value on every day."""
    sizes = series.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.count("sales").alias("k"))
    eligible = sizes.where((F.col("n") >= MIN_DAYS) & (F.col("k") == F.col("n"))).select("store_id")
    return series.join(eligible, "store_id", "left_semi")


def stores_apart(series: DataFrame) -> DataFrame:
    """Spreads the stores over many partitions. A fit takes far longer than the few rows of its
    series suggest, so partitions must not be merged by their size. With as many partitions as
    other shuffles have, Spark would leave out this one and keep the merged ones below it."""
    partitions = 4 * int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(partitions, "store_id")


def holdout_forecasts(series: DataFrame) -> DataFrame:
    """Hold-out forecasts per store, model and day."""
    return forecast_series(series).transform(stores_apart).groupBy("store_id").applyInPandas(_store_forecasts, FORECAST_SCHEMA)


def forecast_intervals(series: DataFrame) -> DataFrame:
    """Forecasts of the hold-out and of the next 30 days, with 95% intervals from the model's
    errors on the hold-out. A model that can't be fitted on a store has no rows there."""
    rows = forecast_series(series).transform(stores_apart).groupBy("store_id").applyInPandas(
        _store_intervals, "store_id string, model string, sale_date date, period string, actual double, forecast double, error double"
    )
    reach = NORMAL_95 * F.col("error")
    return rows.select(
        "store_id", "model", "sale_date", "period", F.nanvl("actual", F.lit(None).cast("double")).alias("actual"), "forecast",
        F.greatest(F.col("forecast") - reach, F.lit(0.0)).alias("lower"), (F.col("forecast") + reach).alias("upper"),
    )


def store_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's next 30 days of revenue by each forecaster, with 95% intervals."""
    return forecast_intervals(sales_series_repair(spark, data_dir))


def write_forecast_intervals(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the forecasts with their intervals; returns them and the (store_id, model) pairs
    that could not be fitted."""
    series = sales_series_repair(spark, data_dir)
    forecast_intervals(series).write.mode("overwrite").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    pairs = forecast_series(series).select("store_id").distinct().select("store_id", F.explode(F.array(*map(F.lit, MODELS))).alias("model"))
    return written, pairs.join(written, ["store_id", "model"], "left_anti")


def rank_forecasts(forecasts: DataFrame) -> DataFrame:
    e = F.col("actual") - F.col("forecast")
    agg = forecasts.groupBy("store_id", "model").agg(
        F.first("status").alias("status"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col("actual") > 1, F.abs(e) / F.col("actual")))).alias("mape"),
    )
    ok = F.col("status") == "ok"
    agg = agg.select("store_id", "model", "status", *[F.when(ok, F.col(c)).alias(c) for c in ["mae", "rmse", "mape"]])
    w = Window.partitionBy("store_id").orderBy(F.col("mape").asc_nulls_last(), F.col("model"))
    ranked = agg.withColumn("_r", F.row_number().over(w))
    return ranked.select("store_id", "model", "status", "mae", "rmse", "mape", F.when(ok & F.col("mape").isNotNull(), F.col("_r")).cast("int").alias("rank"))


def sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out errors and ranks of the three forecasters per store."""
    return rank_forecasts(holdout_forecasts(sales_series_repair(spark, data_dir)))


def write_forecasts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the per-day forecasts and returns the ranked error table."""
    fc = holdout_forecasts(sales_series_repair(spark, data_dir))
    fc.write.mode("overwrite").parquet(out_dir)
    return rank_forecasts(spark.read.parquet(out_dir))


# Augmented Dickey-Fuller test with a constant. Approximate p-values follow MacKinnon
# (1994) and critical values MacKinnon (2010) for one series with a constant term.
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74
ADF_CRITICAL = {"1%": [-3.43035, -6.5393, -16.786, -79.433], "5%": [-2.86154, -2.8903, -4.234, -40.040], "10%": [-2.56677, -1.5384, -2.809, 0.0]}
ADF_SCHEMA = (
    "store_id string, series string, statistic double, p_value double, lags int, n_obs int, "
    "crit_1 double, crit_5 double, crit_10 double, stationary boolean"
)


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_p_value(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _normal_cdf(sum(c * stat**i for i, c in enumerate(coef)))


def _adf_regression(y: np.ndarray, lags: int, start: int):
    dy = np.diff(y)
    rows = np.arange(start, len(dy))
    cols = [np.ones(len(rows)), y[rows]] + [dy[rows - i] for i in range(1, lags + 1)]
    x = np.column_stack(cols)
    target = dy[rows]
    beta, *_ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    n, k = x.shape
    sigma2 = resid @ resid / max(n - k, 1)
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(max(resid @ resid / n, 1e-300)) + 1)
    return beta[1] / math.sqrt(cov[1, 1]), n, 2 * k - 2 * llf


def adf_test(y: np.ndarray) -> dict:
    """ADF statistic with a constant; lag order by AIC up to ceil(12 (n/100)^(1/4)) on a
    common sample, then refitted on all usable rows."""
    n = len(y)
    max_lag = min(int(math.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)
    best = min(range(max_lag + 1), key=lambda p: _adf_regression(y, p, max_lag)[2])
    stat, n_obs, _ = _adf_regression(y, best, best)
    crit = {k: c[0] + c[1] / n_obs + c[2] / n_obs**2 + c[3] / n_obs**3 for k, c in ADF_CRITICAL.items()}
    p = adf_p_value(stat)
    return {"statistic": stat, "p_value": p, "lags": best, "n_obs": n_obs, "crit": crit, "stationary": p < 0.05}


def _store_adf(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf.sort_values("sale_date")["sales"].to_numpy(dtype=float)
    out = []
    for name, series in (("raw", y), ("differenced", np.diff(y))):
        try:
            r = adf_test(series)
            out.append((pdf["store_id"].iloc[0], name, r["statistic"], r["p_value"], r["lags"], r["n_obs"], r["crit"]["1%"], r["crit"]["5%"], r["crit"]["10%"], r["stationary"]))
        except Exception:
            out.append((pdf["store_id"].iloc[0], name, None, None, None, None, None, None, None, None))
    return pd.DataFrame(out, columns=["store_id", "series", "statistic", "p_value", "lags", "n_obs", "crit_1", "crit_5", "crit_10", "stationary"])


def sales_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test per store on raw and differenced repaired daily revenue."""
    series = sales_series_repair(spark, data_dir)
    sizes = series.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.count("sales").alias("k"))
    eligible = sizes.where((F.col("n") >= 20) & (F.col("k") == F.col("n"))).select("store_id")
    return series.join(eligible, "store_id", "left_semi").transform(stores_apart).groupBy("store_id").applyInPandas(_store_adf, ADF_SCHEMA)
