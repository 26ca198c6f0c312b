"""Truncated SVD of a large sparse row table by a randomized range finder.

Each pass multiplies the table by a small dense block on the executors, in Arrow batches. A
task returns one small matrix and Spark adds them up in a tree, so the driver only ever holds
matrices of size (columns x (k + oversampling)). Two power iterations give an accurate basis for
the leading singular subspace; a final pass projects the Gramian onto it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ROWS = 1_000  # multiplied at once


def _products(indices: list, values: list, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The products of sparse rows (none empty) with a dense block, and the rows' entries as
    (row, column, value)."""
    sizes = np.array([len(row) for row in indices])
    columns, entries = np.concatenate(indices).astype(np.int64), np.concatenate(values)
    products = np.add.reduceat(entries[:, None] * block[columns], np.cumsum(sizes) - sizes)
    return products, np.repeat(np.arange(len(sizes)), sizes), columns, entries


def _gram_times(indices: list, values: list, block: np.ndarray) -> np.ndarray:
    """A^T (A block) of sparse rows A."""
    products, rows, columns, entries = _products(indices, values, block)
    order = np.argsort(columns, kind="stable")
    held, starts = np.unique(columns[order], return_index=True)
    out = np.zeros_like(block)
    out[held] = np.add.reduceat(entries[order, None] * products[rows[order]], starts)
    return out


def _projected_gram(indices: list, values: list, block: np.ndarray) -> np.ndarray:
    """(A block)^T (A block) of sparse rows A."""
    products = _products(indices, values, block)[0]
    return products.T @ products


def _summed(vectors: DataFrame, step: Callable, block: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``step`` over all rows."""
    shared = vectors.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            batch = batch[batch["indices"].str.len() > 0]
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                total += step(part["indices"].tolist(), part["values"].tolist(), shared.value)
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = vectors.select("indices", "values").mapInPandas(run, "total binary")
    total = parts.rdd.map(lambda row: np.frombuffer(row["total"])).treeReduce(np.add)
    shared.unpersist()
    return total.reshape(shape)


def randomized_right_basis(vectors: DataFrame, n_cols: int, k: int, oversample: int = 10, power_iters: int = 2, seed: int = 42) -> np.ndarray:
    """Top-``k`` right singular vectors (n_cols x k) of the sparse rows in ``vectors``
    (columns ``indices`` and ``values``), uncentred."""
    width = min(n_cols, k + oversample)
    q = np.random.default_rng(seed).normal(size=(n_cols, width))
    for _ in range(power_iters + 1):
        q, _ = np.linalg.qr(_summed(vectors, _gram_times, q, (n_cols, width)))
    evals, evecs = np.linalg.eigh(_summed(vectors, _projected_gram, q, (width, width)))
    basis = q @ evecs[:, np.argsort(evals)[::-1][:k]]
    if basis.shape[1] < k:
        basis = np.hstack([basis, np.zeros((n_cols, k - basis.shape[1]))])
    return basis
