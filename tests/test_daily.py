import numpy as np
import pandas as pd
import pytest

from kestrel.plans import daily


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_equal_pandas(spark, data_root, folder):
    found = daily.source_daily_series(spark, f"{data_root}/{folder}").toPandas()
    chosen = {"daily_sales": ("sale_date", "sales"), "patient_admissions": ("admission_date", "age"), "posts": ("created_at", "engagement"), "price_bars": ("date", "open")}
    expected = [(s, *c) for s, c in chosen.items()] + [("sensor_readings", "timestamp", f"sensor_0{n}") for n in range(5)]
    assert set(zip(found["source"], found["measure"])) == {(s, m) for s, _, m in expected}
    for source, time, measure in expected:
        rows = pd.read_parquet(f"{data_root}/{folder}/{source}.parquet")
        own = rows.groupby(pd.to_datetime(rows[time]).dt.normalize())[measure].sum(min_count=1).asfreq("D")
        mine = found[(found["source"] == source) & (found["measure"] == measure)].sort_values("day")
        assert (pd.to_datetime(mine["day"]).to_numpy() == own.index.to_numpy()).all()
        assert (mine["filled"].to_numpy() == own.isna().to_numpy()).all()
        assert np.allclose(mine["value"], own.interpolate().ffill().bfill())


def test_columns_are_found_by_type_name_and_prefix(spark):
    rows = spark.sql("SELECT 'x' AS name, 1L AS shop_id, 2.0D AS price, 3 AS Order_total, 4 AS orders_id, DATE '2024-01-01' AS day, 5.0D AS price_old")
    assert daily.time_column(rows) == "day" and daily.time_column(rows.select("name")) is None
    assert daily.measure_columns(rows) == ["Order_total"]
    assert daily.measure_columns(rows.select("name", "price", "day")) == ["price"]
    assert daily.measure_columns(rows, "price") == ["price", "price_old"] and daily.measure_columns(rows.select("name")) == []
