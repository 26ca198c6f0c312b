"""A GRU sequence classifier in NumPy: one GRU layer, a ReLU dense layer on the last
hidden state and a sigmoid output. Training runs through the local-SGD rounds of
``kestrel.operators.models`` (backpropagation through time, Adam updates); scoring runs
in Arrow batches through a pandas UDF."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kestrel.operators import models as ML


MISSING = 0.5  # what the network reads for a null value, the middle of the encoded range


def sequence_array(seqs: pd.Series) -> np.ndarray:
    """(rows, steps, values), with MISSING for nulls."""
    x = np.stack([np.stack([np.asarray(s, dtype=float) for s in seq]) for seq in seqs])
    return np.where(np.isnan(x), MISSING, x)


def gru_init(n_in: int, hidden: int = 32, dense: int = 16, seed: int = 42) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    k = 1.0 / math.sqrt(hidden)
    return {
        "Wx": rng.uniform(-k, k, size=(3 * hidden, n_in)),
        "Wh": rng.uniform(-k, k, size=(3 * hidden, hidden)),
        "bx": np.zeros(3 * hidden),
        "bhn": np.zeros(hidden),
        "W1": rng.normal(0.0, math.sqrt(2.0 / hidden), size=(dense, hidden)),
        "b1": np.zeros(dense),
        "w2": rng.normal(0.0, math.sqrt(1.0 / dense), size=(1, dense)),
        "b2": np.zeros(1),
    }


def _sig(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def gru_forward(p: dict[str, np.ndarray], x: np.ndarray):
    """x: (batch, steps, features). Returns probabilities and the cache for backprop."""
    b, steps, _ = x.shape
    hsz = p["Wh"].shape[1]
    h = np.zeros((b, hsz))
    cache = []
    for t in range(steps):
        gx = x[:, t, :] @ p["Wx"].T + p["bx"]
        gh = h @ p["Wh"].T
        r = _sig(gx[:, :hsz] + gh[:, :hsz])
        z = _sig(gx[:, hsz : 2 * hsz] + gh[:, hsz : 2 * hsz])
        hn = gh[:, 2 * hsz :] + p["bhn"]
        n = np.tanh(gx[:, 2 * hsz :] + r * hn)
        h_new = (1 - z) * n + z * h
        cache.append((x[:, t, :], h, r, z, n, hn))
        h = h_new
    a_pre = h @ p["W1"].T + p["b1"]
    a = np.maximum(a_pre, 0.0)
    prob = _sig(a @ p["w2"].T + p["b2"]).ravel()
    return prob, (cache, h, a_pre, a)


def gru_grads(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray):
    prob, (cache, h_last, a_pre, a) = gru_forward(p, x)
    m = len(y)
    eps = 1e-9
    loss = float(-np.mean(y * np.log(prob + eps) + (1 - y) * np.log(1 - prob + eps)))
    g = {k: np.zeros_like(v) for k, v in p.items()}
    d_out = ((prob - y) / m)[:, None]
    g["w2"] = d_out.T @ a
    g["b2"] = d_out.sum(axis=0)
    da = d_out @ p["w2"] * (a_pre > 0)
    g["W1"] = da.T @ h_last
    g["b1"] = da.sum(axis=0)
    dh = da @ p["W1"]
    for xt, h_prev, r, z, n, hn in reversed(cache):
        dn = dh * (1 - z)
        dz = dh * (h_prev - n)
        dh_prev = dh * z
        dn_pre = dn * (1 - n * n)
        dr = dn_pre * hn
        dhn = dn_pre * r
        dr_pre = dr * r * (1 - r)
        dz_pre = dz * z * (1 - z)
        dgx = np.concatenate([dr_pre, dz_pre, dn_pre], axis=1)
        dgh = np.concatenate([dr_pre, dz_pre, dhn], axis=1)
        g["Wx"] += dgx.T @ xt
        g["bx"] += dgx.sum(axis=0)
        g["Wh"] += dgh.T @ h_prev
        g["bhn"] += dhn.sum(axis=0)
        dh = dh_prev + dgh @ p["Wh"]
    return loss, g


def adam_step(state: dict):
    """An SGD step function with Adam moments kept per partition for the current round."""

    def step(params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, lr: float) -> float:
        loss, grads = gru_grads(params, x, y)
        state["t"] = state.get("t", 0) + 1
        t = state["t"]
        for k, gk in grads.items():
            m = state.setdefault(("m", k), np.zeros_like(gk))
            v = state.setdefault(("v", k), np.zeros_like(gk))
            m[:] = 0.9 * m + 0.1 * gk
            v[:] = 0.999 * v + 0.001 * gk * gk
            params[k] -= lr * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        return loss

    return step


def train_gru(
    train: DataFrame, seq_col: str, label: str, hidden: int = 32, dense: int = 16, lr: float = 0.005,
    batch: int = 64, epochs: int = 40, rounds: int = 4, seed: int = 42,
) -> tuple[dict[str, np.ndarray], list[float]]:
    """Trains the GRU classifier on ``seq_col`` (array<array<double>>) by local-SGD rounds.
    Null values count as MISSING."""
    table = ML.staged_training_table(train.select(F.col(seq_col).alias("x"), F.col(label).cast("double").alias("y")))
    first = table.select("x").first()
    n_in = len(first["x"][0])
    params = gru_init(n_in, hidden, dense, seed)

    def to_xy(frame: pd.DataFrame):
        return sequence_array(frame["x"]), frame["y"].to_numpy(dtype=float)

    sc = train.sparkSession.sparkContext
    history: list[float] = []
    per_round = max(1, epochs // rounds)
    done, r = 0, 0
    while done < epochs:
        ep = min(per_round, epochs - done)
        b = sc.broadcast(params)
        fn = ML.local_sgd(_fresh_adam(), ep, batch, lr, seed, to_xy)(b, r)
        flat, losses = ML.train_shards(table, fn, ep)
        b.unpersist()
        params = ML._unflatten(params, flat)
        history += losses
        done += ep
        r += 1
    return params, history


class _fresh_adam:
    """Steps through a shard's rows, with an Adam state that starts empty in each shard."""

    def __init__(self):
        self.state: dict = {}

    def __call__(self, params, x, y, lr, batch):
        step, total = adam_step(self.state), 0.0
        for s in range(0, len(y), batch):
            part = slice(s, s + batch)
            total += step(params, x[part], y[part], lr) * len(y[part])
        return total / len(y)


def gru_score_udf(params: dict[str, np.ndarray]):
    """A pandas UDF giving the churn probability of each sequence."""
    weights = {k: np.asarray(v) for k, v in params.items()}

    @F.pandas_udf(DoubleType())
    def score(seqs: pd.Series) -> pd.Series:
        return pd.Series(gru_forward(weights, sequence_array(seqs))[0])

    return score


def score_sequences(df: DataFrame, seq_col: str, params: dict[str, np.ndarray], out: str = "score") -> DataFrame:
    return df.withColumn(out, gru_score_udf(params)(F.col(seq_col)))


def standin_gru(n_in: int = 5, hidden: int = 32, dense: int = 16) -> dict[str, np.ndarray]:
    """Fixed stand-in GRU weights given by formula, for scoring without a trained network."""
    def grid(rows: int, cols: int, a: int, b: int, m: int, scale: float) -> np.ndarray:
        return np.array([[((a * i + b * j) % m - (m - 1) / 2) * scale for j in range(cols)] for i in range(rows)])

    return {
        "Wx": grid(3 * hidden, n_in, 1, 2, 7, 0.1),
        "Wh": grid(3 * hidden, hidden, 3, 1, 5, 0.05),
        "bx": np.zeros(3 * hidden),
        "bhn": np.zeros(hidden),
        "W1": grid(dense, hidden, 1, 3, 5, 0.1),
        "b1": np.full(dense, 0.01),
        "w2": grid(1, dense, 1, 1, 4, 0.25),
        "b2": np.array([-0.1]),
    }

