import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives
from kestrel.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, positives=5, negatives=10):
    usable = [
        (i, label, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int))
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (anchor, label, vector) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, other) for n, (i, other, v) in enumerate(usable) if n != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up_rows():
    # Made up for the test: clusters, equal vectors, a label with one row, and unusable rows.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(n, n % 3, (centres[n % 6] + 0.4 * rng.normal(size=8)).tolist()) for n in range(400)]
    rows += [(n, n % 2, centres[0].tolist()) for n in range(1000, 1060)]
    rows += [(2000, 9, centres[1].tolist()), (2010, None, centres[1].tolist()), (2020, 1, None), (2030, 0, [0.0] * 8)]
    return rows + [(2040, 1, [math.nan] + [1.0] * 7), (2050, 1, [None] + [1.0] * 7), (None, 1, [1.0] * 8), (2060, 1, [-1.0] * 8)]


@pytest.mark.parametrize("block", [16_384, 100])
def test_mined_negatives_equal_brute_force(spark, made_up_rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "INDEX_BLOCK", block)
    rows = spark.createDataFrame(made_up_rows, SCHEMA).selectExpr("*", "1 AS row", "2 AS block", "3 AS asks")
    found = mine_hard_negatives(rows.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(made_up_rows)


def test_far_cells_are_not_visited(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(hard_negatives, "RUN_ROWS", 1)
    rng = np.random.default_rng(4)
    centres = 100 * rng.normal(size=(16, 8))
    vectors = np.concatenate([centre + rng.normal(size=(50, 8)) for centre in centres])
    rows = pd.DataFrame({"row": range(800), "vec_id": range(800), "label": 0, "v": list(vectors)})
    books = [hard_negatives.fit_codebook(vectors[:, :4]), hard_negatives.fit_codebook(vectors[:, 4:])]
    index = hard_negatives.CellIndex(rows, books)
    visited = []
    cells = index.cells
    index.cells = lambda vector: (visited.append(c) or c for c in cells(vector))
    anchor = next(rows.itertuples())
    (best,) = hard_negatives.best_in_windows(index, anchor, True, [(-np.inf, np.inf)], 5)
    scores = vectors @ vectors[0]
    assert [i for _, i in best] == [i for i in np.argsort(-scores, kind="stable") if i][:5]
    assert len(visited) < len(list(cells(vectors[0]))) / 2


def test_tables_without_usable_rows_return_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, 1, None)], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, 1, [1.0, 2.0])], SCHEMA), F.lit(True)).count() == 0
