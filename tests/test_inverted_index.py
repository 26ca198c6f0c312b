import numpy as np
import pytest

from kestrel.operators import blocks

DIM = 60
SCHEMA = "id long, indices array<int>, values array<double>"


def _rows(rng, n, topics=4):
    """Made-up sparse rows: each topic has its own terms, some rows repeat, some are empty."""
    out = []
    for i in range(n):
        own = DIM // topics * int(rng.integers(topics))
        terms = np.sort(rng.choice(np.arange(own, own + DIM // topics), size=int(rng.integers(0, 6)), replace=False))
        values = rng.integers(1, 5, len(terms)).astype(float)
        out.append((i, terms.tolist(), (values / (np.linalg.norm(values) or 1)).tolist()))
    return out


def _dense(rows):
    out = np.zeros((len(rows), DIM))
    for row, (_, terms, values) in zip(out, rows):
        row[terms] = np.round(values, 12)
    return out


def test_groups_without_shared_words_are_not_visited(spark):
    from pyspark.sql import functions as F

    bounds = spark.createDataFrame([([0.9, 0.0, 0.4, 0.7], 0.5)], "bounds array<double>, least double")
    assert bounds.select(blocks.worth_visiting(F.col("bounds"), F.col("least"))).first()[0] == [0, 3]
