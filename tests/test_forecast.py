import numpy as np
from pyspark.sql import functions as F

from kestrel.plans.sales import forecast


def _arma(n, ar, ma, seed=1):
    """A simulated series, after a run-in."""
    e = np.random.default_rng(seed).normal(size=n + 200)
    w = np.zeros(n + 200)
    for t in range(2, len(w)):
        w[t] = ar[0] * w[t - 1] + ar[1] * w[t - 2] + e[t] + ma[0] * e[t - 1] + ma[1] * e[t - 2]
    return w[200:]


def test_filter_gives_the_exact_likelihood():
    ar, ma = np.array([0.5, -0.3]), np.array([0.4, 0.2])
    w = _arma(40, ar, ma)
    errors, variances, _, _ = forecast.filter_arma(w, ar[:, None], ma[:, None])
    # The covariance matrix of the series from its expansion in past innovations.
    psi = np.zeros(400)
    for k in range(400):
        psi[k] = (k == 0) + (ma[k - 1] if 1 <= k <= 2 else 0) + sum(ar[i] * psi[k - 1 - i] for i in range(2) if k > i)
    cov = np.array([[psi[abs(i - j) :] @ psi[: 400 - abs(i - j)] for j in range(40)] for i in range(40)])
    assert np.isclose((errors[:, 0] ** 2 / variances[:, 0]).sum(), w @ np.linalg.solve(cov, w))
    assert np.isclose(np.log(variances[:, 0]).sum(), np.linalg.slogdet(cov)[1])


def test_lags_are_inverted_as_by_recursion():
    x, first, second = np.random.default_rng(3).normal(size=50), np.array([-1.6, 0.4]), np.array([0.7, 0.2])
    e = np.zeros((56, 2))
    for t in range(50):
        e[t + 6] = x[t] - first * e[t + 3] - second * e[t]
    assert np.allclose(forecast.invert_lags(x[:, None], first, second, lag=3), e[6:])


def test_lasso_is_solved_exactly_for_nearly_equal_columns():
    rng = np.random.default_rng(4)
    columns = np.maximum(np.linspace(0, 1, 400)[:, None] - np.linspace(0, 0.8, 27)[1:-1], 0)
    y = columns @ rng.normal(size=25) + 0.01 * rng.normal(size=400)
    gram, target, least = columns.T @ columns, columns.T @ y, 1e-3
    found = forecast.lasso(gram, target, least, np.zeros(25))
    slope = target - gram @ found
    assert np.abs(slope).max() <= least * 1.0001
    assert np.allclose(slope[found != 0], least * np.sign(found[found != 0]), atol=1e-7)


def test_fits_of_a_small_table_are_spread_over_tasks(spark, sf_dir):
    fits = forecast.sales_stationarity_test(spark, sf_dir).select("store_id", F.spark_partition_id().alias("task"))
    assert fits.select("task").distinct().count() > 1


def test_known_coefficients_are_recovered():
    ar, ma = [0.6, -0.4], [0.5, 0.3]
    found = forecast.arma_coefficients(forecast.fit_arma(_arma(4000, ar, ma)))
    assert np.allclose(found[0], ar, atol=0.1) and np.allclose(found[1], ma, atol=0.1)


def test_one_planted_change_of_trend_is_found():
    n, rng = 600, np.random.default_rng(2)
    s = np.arange(n) / (n - 1)
    places = np.linspace(0, 0.8, 27)[1:-1]
    y = 0.3 + 0.2 * s + 0.6 * np.maximum(s - places[12], 0) + 0.01 * rng.normal(size=n)
    others = np.column_stack([np.ones(n), s])
    changes, rest = forecast.trend_changes(np.maximum(s[:, None] - places, 0), others, np.full(2, 1e-6), y, 0.05)
    assert np.argmax(np.abs(changes)) in (11, 12, 13) and (changes == 0).sum() >= 18
    assert abs(changes[10:15].sum() - 0.6) < 0.1 and abs(rest[1] - 0.2) < 0.05


def test_intervals_cover_holdout_and_future(spark, sf_dir, tmp_path):
    written, failed = forecast.write_forecast_intervals(spark, sf_dir, str(tmp_path / "intervals"))
    found = written.toPandas()
    assert failed.count() == 0
    for _, rows in found.groupby(["store_id", "model"]):
        rows = rows.sort_values("sale_date")
        assert rows["period"].tolist() == ["holdout"] * 60 + ["future"] * 30
        assert rows["actual"].notna().tolist() == [True] * 60 + [False] * 30
        held = rows[:60]
        spread = 1.96 * np.sqrt(((held["actual"] - held["forecast"]) ** 2).mean())
        assert np.allclose(rows["upper"] - rows["forecast"], spread)
        assert np.allclose(rows["lower"], np.maximum(rows["forecast"] - spread, 0))
    held = found[(found["period"] == "holdout") & (found["actual"] > 1)]
    mape = (100 * (held["actual"] - held["forecast"]).abs() / held["actual"]).groupby([held["store_id"], held["model"]]).mean()
    assert mape.groupby("store_id").min().median() < 25
