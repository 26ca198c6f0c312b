import numpy as np
from kestrel.operators import recurrent as R
from kestrel.plans.sales import forecast
from kestrel.plans.sensors import sensor_time_split_summary


def _numeric_grad(f, params, key, idx, h=1e-6):
    old = params[key][idx]
    params[key][idx] = old + h
    up = f()
    params[key][idx] = old - h
    down = f()
    params[key][idx] = old
    return (up - down) / (2 * h)


def test_gru_gradients_match_numeric():
    rng = np.random.default_rng(1)
    p = R.gru_init(3, hidden=4, dense=3, seed=3)
    x = rng.normal(size=(5, 6, 3))
    y = np.array([0, 1, 1, 0, 1], dtype=float)
    _, g = R.gru_grads(p, x, y)
    def loss():
        return R.gru_grads(p, x, y)[0]

    for key in ["Wx", "Wh", "bx", "bhn", "W1", "w2"]:
        idx = tuple(rng.integers(0, s) for s in p[key].shape)
        assert abs(_numeric_grad(loss, p, key, idx) - g[key][idx]) < 1e-5, key


def test_forecast_job_laws(spark, sf_dir):
    out = forecast.sales_forecast_job(spark, sf_dir).toPandas()
    ok = out[out["status"] == "ok"]
    assert (ok[["mae", "rmse", "mape"]] >= 0).all().all()
    for _, grp in ok.groupby("store_id"):
        ranked = grp.sort_values(["mape", "model"])
        assert list(ranked["rank"]) == list(range(1, len(grp) + 1))
    assert ok[ok["rank"] == 1]["mape"].median() < 25


def test_forecasters_recover_planted_series():
    t = np.arange(400, dtype=float)
    y = 1000 + 2 * t + 200 * np.sin(2 * np.pi * t / 7)
    for name, fn in forecast.FORECASTERS.items():
        f = fn(y[:340], 60)
        mape = np.mean(np.abs(f - y[340:]) / y[340:]) * 100
        assert mape < 10, (name, mape)


def test_adf_rejects_unit_root_only_for_stationary_series():
    rng = np.random.default_rng(5)
    walk = np.cumsum(rng.normal(size=500))
    noise = rng.normal(size=500)
    assert not forecast.adf_test(walk)["stationary"]
    assert forecast.adf_test(noise)["stationary"]
    assert forecast.adf_p_value(-10) < 0.001 and forecast.adf_p_value(1.0) > 0.9
