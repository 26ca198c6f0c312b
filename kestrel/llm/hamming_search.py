"""Nearest neighbours by multi-index hashing of learnt binary codes.

Rotations fitted on a bounded sample turn vectors into 128-bit codes. Each block of the
index keeps one sorted table per 8-bit substring of its codes. Two codes within Hamming
radius r agree up to r // 16 bits in at least one substring, so probing the substring values
that near reaches every code within r. Those codes are reranked by exact inner products.
The radius is the one that holds nearly all true neighbours inside the sample; in the whole
table neighbours are nearer still.

Queries and index rows meet in blocks of bounded size; only the best k per block move on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

ROTATION_BITS = 64
BITS = 2 * ROTATION_BITS
PARTS = BITS // 8
INDEX_BLOCK = 65_536  # rows per block of the index
QUERY_BLOCK = 1_024
SAMPLE = 4_096  # vectors that rotations and radius are fitted on
HELD_SHARE = 0.97  # of the sample's true neighbours that the radius must hold

_VALUES = np.arange(256, dtype=np.uint8)


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Projection to ROTATION_BITS axes by iterative quantization: a rotation of the principal
    axes that brings the projections near to the corners of a cube. Fewer dimensions than
    bits are first spread over random directions."""
    rng = np.random.default_rng(seed)
    values, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, np.argsort(-values)][:, :ROTATION_BITS]
    if axes.shape[1] < ROTATION_BITS:
        axes = axes @ rng.standard_normal((axes.shape[1], ROTATION_BITS))
    projected = sample @ axes
    rotation, _ = np.linalg.qr(rng.standard_normal((ROTATION_BITS, ROTATION_BITS)))
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return axes @ rotation


def fit_codes(sample: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """The projection of two rotations side by side, and the search radius."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    projection = np.hstack([learn_rotation(unit, seed) for seed in (0, 1)])
    codes = binary_codes(sample, projection)
    asked = min(len(sample), 256)
    scores = sample[:asked] @ sample.T
    scores[np.arange(asked), np.arange(asked)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : max(1, min(k, len(sample) - 1))]
    distances = np.bitwise_count(codes[:asked, None, :] ^ codes[best]).sum(axis=2)
    return projection, int(np.quantile(distances, HELD_SHARE))


def binary_codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """(rows, PARTS) bytes of sign bits."""
    return np.packbits(vectors @ projection >= 0, axis=1)


class CodeIndex:
    """One table per substring: row numbers sorted by the substring's value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.ascontiguousarray(codes).view(np.uint64)
        self.order = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.starts = [np.searchsorted(codes[o, p], np.arange(257)) for p, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Row numbers of every code within the Hamming radius, ascending."""
        found = np.zeros(len(self.codes), dtype=bool)
        for p in range(PARTS):
            for value in np.flatnonzero(np.bitwise_count(_VALUES ^ code[p]) <= radius // PARTS):
                found[self.order[p][self.starts[p][value] : self.starts[p][value + 1]]] = True
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.codes[near] ^ code.view(np.uint64)).sum(axis=1) <= radius]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, projection: np.ndarray, least: int, k: int) -> pd.DataFrame:
    """The k best rows of one index block for each query of one query block. The radius
    grows where fewer than k codes lie within it, so that every query gets its k."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    if queries.empty or rows.empty:
        return empty
    rows = rows.sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = np.stack(rows["v"].to_numpy()).astype(np.float64)
    wanted = np.stack(queries["v"].to_numpy()).astype(np.float64)
    index = CodeIndex(binary_codes(vectors, projection))
    out = []
    for query_id, vector, code in zip(queries["vec_id"], wanted, binary_codes(wanted, projection)):
        for radius in range(least, BITS + PARTS, PARTS):
            near = index.within(code, radius)
            near = near[ids[near] != query_id]
            if len(near) >= k:
                break
        scores = vectors[near] @ vector
        if len(near) > 4 * k:
            best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            near, scores = near[best], scores[best]
        # einsum adds in one order whatever the block, so equal vectors get equal scores
        scores = np.einsum("ij,j->i", vectors[near], vector)
        top = np.lexsort((ids[near], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][top], "score": scores[top]}))
    return pd.concat(out)


def usable(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k other rows with the largest inner product for every query row.

    ``rows`` has vec_id and an array ``embedding``; unusable vectors take no part, and all
    usable ones must have the same length. Returns query_id, rank from 1, vec_id and score,
    nearest first, ties to the smaller vec_id. With fewer than k candidates all are returned.
    The search is approximate for inner products far below the vectors' lengths."""
    usable_rows = rows.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("v"), is_query.alias("is_query"))
    # The sample is the rows with the smallest hashes: bounded, and the same on every run.
    sample = usable_rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(SAMPLE).toPandas()
    if sample.empty:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projection, radius = fit_codes(np.stack(sample["v"].to_numpy()).astype(np.float64), k)
    totals = usable_rows.agg(F.count("*"), F.count_if("is_query")).first()
    index_blocks, query_blocks = -(-totals[0] // INDEX_BLOCK), max(1, -(-totals[1] // QUERY_BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = usable_rows.select("vec_id", "v", block(index_blocks).alias("i"), every(query_blocks).alias("q"))
    queries = usable_rows.where("is_query").select("vec_id", "v", every(index_blocks).alias("i"), block(query_blocks).alias("q"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_block(left, right, projection, radius, k)

    found = (
        queries.groupBy("i", "q").cogroup(index.groupBy("i", "q")).applyInPandas(run, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose vec_id is divisible by 20."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
