"""Hard negatives for contrastive training, found through an inverted multi-index.

An anchor's positives are its best rows of the same label. A hard negative of a positive is a
row of another label that scores near the positive, inside a window of shares of its score:
near enough to be hard, far enough not to be a mislabelled positive.

Each block of the index splits its vectors into halves. Every half is assigned to the nearest
codeword of its codebook, and the two codewords name the row's cell. A codeword's score plus
the anchor's length times the codeword's radius bounds the half-score of all its members. A
heap visits cells by the sum of both bounds, highest first. As no later cell can score above
the next bound, an anchor stops once that bound cannot change any of its lists.

Vectors are multiplied by a scale and rounded down to integers, so that scores are exact.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.blocks import search_blocks
from kestrel.session import materialize

CODEWORDS = 16  # per half
SAMPLE = 4_096  # vectors that the codebooks are fitted on
RUN_ROWS = 2_048  # rows of neighbouring cells that are scored at once
INDEX_BLOCK = 16_384  # rows per block of the index
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # percent of the positive's score

def fit_codebook(half: np.ndarray, steps: int = 10) -> np.ndarray:
    """Codewords of one half of the sample, by k-means from evenly spaced rows."""
    words = half[np.linspace(0, len(half) - 1, min(CODEWORDS, len(half))).astype(int)].copy()
    for _ in range(steps):
        nearest = assign(half, words)
        for w in np.unique(nearest):
            words[w] = half[nearest == w].mean(axis=0)
    return words


def assign(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The nearest codeword of every row."""
    return np.argmin((words * words).sum(axis=1) - 2 * half @ words.T, axis=1)


class CellIndex:
    """Rows of one block, sorted by cell."""

    def __init__(self, rows: pd.DataFrame, codebooks: list[np.ndarray]) -> None:
        vectors = np.stack(rows["v"].to_numpy())
        self.codebooks, self.cut = codebooks, codebooks[0].shape[1]
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        codes = [assign(half, words) for half, words in zip(halves, codebooks)]
        self.radii = []
        for half, words, code in zip(halves, codebooks, codes):
            radius = np.full(len(words), -np.inf)  # of a codeword without members
            np.maximum.at(radius, code, np.linalg.norm(half - words[code], axis=1))
            self.radii.append(radius)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.vectors = vectors[order]
        self.rows, self.ids, self.labels = (rows[name].to_numpy()[order] for name in ("row", "vec_id", "label"))

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, slice]]:
        """(upper bound of scores, rows) of the cells, by descending bound."""
        bounds, orders = [], []
        for half, words, radius in zip((vector[: self.cut], vector[self.cut :]), self.codebooks, self.radii):
            # A little more than the exact bound, for rounding in the distances.
            length = np.linalg.norm(half) * (1 + 1e-9)
            bound = words @ half + np.where(np.isfinite(radius), radius * length + 1e-3, -np.inf)
            orders.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[orders[-1]])
        first, second = bounds
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = orders[0][i] * len(second) + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])


    def runs(self, vector: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """The cells joined into runs of about RUN_ROWS rows, each with its first cell's bound."""
        first, parts, size = 0.0, [], 0
        for bound, cell in self.cells(vector):
            if size >= RUN_ROWS:
                yield first, np.concatenate(parts)
                parts, size = [], 0
            if not parts:
                first = bound
            parts.append(np.arange(cell.start, cell.stop))
            size += len(parts[-1])
        if parts:
            yield first, np.concatenate(parts)


def best_in_windows(index: CellIndex, anchor, same_label: bool, windows: list[tuple[int, int]], k: int) -> list[list]:
    """For each window (lowest, highest score) the k best rows, as ascending (-score, id)."""
    vector = np.asarray(anchor.v)
    found: list[list] = [[] for _ in windows]

    def least(best: list, low: float) -> float:
        return max(low, -best[-1][0]) if len(best) == k else low

    for bound, cell in index.runs(vector):
        needed = min(least(best, low) for best, (low, _) in zip(found, windows))
        if bound < needed:
            break
        scores = index.vectors[cell] @ vector
        fits = ((index.labels[cell] == anchor.label) == same_label) & (index.rows[cell] != anchor.row) & (scores >= needed)
        scores, ids = scores[fits], index.ids[cell][fits]
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        for best, (low, high) in zip(found, windows):
            start = np.searchsorted(-scores, -high, side="left")
            end = np.searchsorted(-scores, -least(best, low), side="right")
            for score, vec_id in zip(scores[start : min(end, start + k)].tolist(), ids[start:].tolist()):
                insort(best, (-score, vec_id))
            del best[k:]
    return found


def find_positives(k: int) -> Callable:
    def search(index: CellIndex, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for anchor in anchors.itertuples():
            (best,) = best_in_windows(index, anchor, True, [(-np.inf, np.inf)], k)
            out += [(anchor.row, anchor.vec_id, vec_id, int(-score)) for score, vec_id in best]
        return pd.DataFrame(out, columns=["row", "anchor_id", "positive_id", "positive_score"])

    return search


def find_negatives(k: int, shares: tuple[int, int]) -> Callable:
    def search(index: CellIndex, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for anchor in anchors.itertuples():
            scores = anchor.positives.tolist()
            windows = [(-(-shares[0] * score // 100), shares[1] * score // 100) for score in scores]
            for place, best in enumerate(best_in_windows(index, anchor, False, windows, k)):
                out += [(anchor.row, place, vec_id, int(-score)) for score, vec_id in best]
        return pd.DataFrame(out, columns=["row", "place", "negative_id", "negative_score"])

    return search


def usable_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(row, vec_id, label, v) of rows without nulls and with finite components, in integers.
    Where lengths differ, only vectors of the most frequent length take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    given = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 1))
    numbered = given.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.col("label").cast("int").alias("label"), whole.alias("v")
    ).transform(materialize, "vectors")
    length = numbered.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return numbered.where(F.size("v") == (length["length"] if length else 0))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of (vec_id, label, embedding) rows for the anchors among them.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score. Each anchor has its ``positives`` best other rows of its label; each of
    them the ``negatives`` best rows of other labels whose score is within ``window`` percent
    of the positive's. Ties go to the smaller vec_id; with fewer rows all are returned. Rows
    with a null, or a component that is not finite, take no part. Rows that repeat a vec_id
    count each on its own. Scores are exact up to 2**53."""
    spark = rows.sparkSession
    vectors = usable_vectors(rows, scale)
    total = vectors.count()
    if not total:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    # The hash keeps the sorting below small however many partitions there are.
    likely = F.pmod(F.xxhash64("row"), F.lit(total)) < 2 * SAMPLE
    sample = np.stack(vectors.where(likely).orderBy(F.xxhash64("row")).limit(SAMPLE).toPandas()["v"].to_numpy())
    cut = sample.shape[1] // 2
    codebooks = [fit_codebook(sample[:, :cut]), fit_codebook(sample[:, cut:])]
    blocks = -(-total // INDEX_BLOCK)

    anchors = vectors.where(is_anchor)
    index = vectors.withColumn("block", F.pmod("row", F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def build(block: pd.DataFrame) -> CellIndex:
        return CellIndex(block, codebooks)

    found = search_blocks(
        index, anchors.select("*", every), blocks, build, find_positives(positives), "row long, anchor_id long, positive_id long, positive_score long"
    )
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")) - 1
    chosen = found.withColumn("place", place).where(F.col("place") < positives).transform(materialize, "positives")
    listed = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    asked = anchors.join(listed, "row").withColumn("positives", F.col("p.positive_score"))
    near = search_blocks(
        index, asked.drop("p").select("*", every), blocks, build, find_negatives(negatives, window), "row long, place int, negative_id long, negative_score long"
    )
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id"))
    best = near.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return best.join(chosen, ["row", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
