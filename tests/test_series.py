import numpy as np
import pytest

from kestrel.plans import sales, sensors

SENSOR_QUERIES = [
    "sensor_hourly_clean",
    "sensor_feature_table",
    "sensor_time_split_summary",
    "sensor_audit_report",
    "sensor_fill_share",
]
SALES_QUERIES = [
    "sales_series_repair",
    "sales_wma_backtest",
    "sales_rolling_centered",
    "sales_year_overlay",
    "sales_autocorrelation",
    "sales_decomposition",
]


def test_cadence_counts_repeated_timestamps_as_gaps_of_zero(spark):
    times = ["00:00:00", "00:00:00", "00:00:00", "01:00:00", "03:00:00"]
    rows = spark.createDataFrame([("m", t) for t in times] + [("n", "00:00:00")], "machine_id string, t string").selectExpr(
        "machine_id", "CAST('2024-01-01 ' || t AS TIMESTAMP_NTZ) AS timestamp", *[f"1.0D AS {c}" for c in sensors.SENSORS], "0 AS machine_status"
    )
    found = {(r["machine_id"], r["check"]): r["value"] for r in sensors.audit_readings(rows).where("`column` = 'timestamp'").collect()}
    assert [found["m", c] for c in ("modal_gap", "other_gaps", "min_gap", "max_gap")] == [0.0, 2.0, 0.0, 7200.0]
    assert [found["n", c] for c in ("modal_gap", "other_gaps", "min_gap", "max_gap")] == [None] * 4


def test_a_store_with_one_day_has_no_tested_days(spark):
    series = spark.sql("SELECT 'a' AS store_id, DATE '2024-01-01' AS sale_date, 5.0D AS sales")
    assert tuple(sales.wma_backtest(series).first()) == ("a", 0, None, None, None)


def test_hourly_clean_is_idempotent(spark, sf_dir):
    hourly = sensors.sensor_hourly_clean(spark, sf_dir)
    again_input = hourly.selectExpr(
        "CAST(0 AS BIGINT) AS reading_id", "machine_id", "timestamp", "timestamp AS received_at",
        "sensor_00", "sensor_01", "sensor_02", "sensor_03", "sensor_04", "machine_status",
    )
    again = sensors.hourly_clean(again_input)
    assert hourly.exceptAll(again).count() == 0 and again.exceptAll(hourly).count() == 0


def test_pacf_matches_yule_walker(spark, sf_dir):
    acf = sales.sales_autocorrelation(spark, sf_dir).toPandas()
    pacf = sales.sales_partial_autocorrelation(spark, sf_dir).toPandas()
    for store, grp in acf.groupby("store_id"):
        r = grp.sort_values("lag")["acf"].to_numpy()
        got = pacf[pacf.store_id == store].sort_values("lag")["pacf"].to_numpy()
        assert got[0] == 1.0
        for k in range(1, min(len(r), 12)):
            mat = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(mat, r[1 : k + 1])
            assert abs(phi[-1] - got[k]) < 1e-8


def test_seasonal_fit_recovers_known_coefficients():
    from kestrel.plans.sales.forecast import fit_seasonal

    rng = np.random.default_rng(5)
    a, sa, m, sm = 0.5, 0.3, -0.4, -0.6
    e, w = rng.normal(size=6000), np.zeros(6000)
    for t in range(8, 6000):
        w[t] = a * w[t - 1] + sa * w[t - 7] - a * sa * w[t - 8] + e[t] + m * e[t - 1] + sm * e[t - 7] + m * sm * e[t - 8]
    # An autoregressive and a moving term of like size nearly cancel, so they are compared by their effect.
    found = fit_seasonal(w, 7)
    assert abs((found[0] + found[2]) - (a + m)) < 0.05 and abs((found[1] + found[3]) - (sa + sm)) < 0.05
    assert np.abs(found - [a, sa, m, sm]).max() < 0.2
