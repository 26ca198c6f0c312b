import datetime as dt

import numpy as np
import pandas as pd
import pytest
from kestrel.plans import chat, prices
from kestrel.plans.statements import statement
from tests.oracle import assert_same

PRICE_QUERIES = ["price_ohlc_validation", "price_indicators", "price_return_moments", "price_return_histogram", "price_wma_backtest"]
CHAT_QUERIES = [
    "chat_category_profile",
]


@pytest.mark.parametrize("name", CHAT_QUERIES)
def test_chat_matches_statement(spark, sf_dir, name):
    assert_same(getattr(chat, name)(spark, sf_dir), statement(name), sf_dir, tol=1e-7)


@pytest.mark.parametrize("name", ["price_indicators", "price_wma_backtest"])
def test_matches_statement_on_odd_rows(spark, odd_dir, name):
    mod = prices if name.startswith("price") else chat
    assert_same(getattr(mod, name)(spark, odd_dir), statement(name), odd_dir, tol=1e-7)


def test_price_sequences_match_pandas(spark, sf_dir):
    got = prices.price_sequences(spark, sf_dir).toPandas()
    ind = prices.price_indicators(spark, sf_dir).toPandas()
    bars = pd.read_parquet(f"{sf_dir}/price_bars.parquet")
    kept = bars.sort_values("bar_id").groupby(["ticker", "date"]).tail(1)[["ticker", "date", "volume"]]
    ind = ind.merge(kept, on=["ticker", "date"])
    rows = 0
    for ticker, g in ind.groupby("ticker"):
        g = g[g["close"].notna() & g["ret"].notna()].sort_values("date").reset_index(drop=True)
        m = len(g)
        cut = int(np.floor(0.8 * m))
        feats = g[["close", "ret", "volume"]].astype(float).to_numpy()
        lo, hi = feats[:cut].min(axis=0), feats[:cut].max(axis=0)
        rng = np.where(hi - lo == 0, 1.0, hi - lo)
        scaled = (feats - lo) / rng
        mine = got[got.ticker == ticker].sort_values("date").reset_index(drop=True)
        assert len(mine) == max(0, m - 20)
        for t in range(20, m):
            row = mine.iloc[t - 20]
            assert row["date"] == g.loc[t, "date"]
            assert np.allclose(np.array(list(row["window"])), scaled[t - 20 : t], atol=1e-12)
            assert abs(row["target"] - scaled[t, 0]) < 1e-12
            assert row["split"] == ("train" if t < cut else "test")
        rows += len(mine)
    assert rows == len(got)


def test_null_responses_stay_null_in_sequences(spark):
    rows = [(1, "c", "2024-01-01 10:00", "billing", "positive", "chat", None, 1, 0), (2, "c", "2024-01-02 10:00", "cancel", None, "chat", 90, 0, 0)]
    events = spark.createDataFrame(
        rows, "event_id long, customer_id string, t string, intent string, sentiment string, channel string, response_time_min int, resolved int, churned_30d int"
    ).selectExpr("*", "to_timestamp(t) AS ts")
    row = chat.recent_sequences(events, max_len=3).first()
    assert row.sequence == [[0.0] * 5, [0.5, 1.0, 0.0, 1.0, None], [1.0, 0.5, 0.0, 0.0, 1.0]]


def test_timestamp_sample_is_repeatable(spark, odd_dir):
    first = chat.chat_timestamp_sample(spark, odd_dir).collect()
    assert len(first) == 8 and first == chat.chat_timestamp_sample(spark, odd_dir).collect()
    assert first != chat.chat_timestamp_sample(spark, odd_dir, seed=1).collect()
