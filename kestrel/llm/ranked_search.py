"""Ranked lexical search: the best documents for each query by the words they share.

A document's score sums, over the query's terms, the term's weight (rarer is heavier) times
an impact that grows with its occurrences and falls with the document's length. All of it is
integer arithmetic, so every run gives the same scores.

The work takes two passes over the documents. The first counts the terms of whole texts; only
terms that some query holds are kept. The second turns each run of documents into posting
lists, each with a sparse table that answers "which document has the highest impact in this
part of the list" in constant time. A query then searches intervals of documents, best first:
the sum of its terms' highest impacts bounds every document of an interval. The interval with
the highest bound is split at its document of highest impact, that document is scored, and
the two halves get bounds of their own. The search ends when no bound reaches the k-th best
document, which later runs of the same task start from.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import SLICE, SpanHasher, encode, mix, slices
from kestrel.session import materialize
from kestrel.sources.tables import read_table

TOP_K = 10
QUERY_TERMS = 1_000_000  # terms, with repeats between queries, that one pass searches for
BLOCK_POSTINGS = 2_000_000  # postings that are indexed at once
SPLITS = 16  # intervals split together
LAST_ID = 2**63 - 1  # stands for a null id, which comes last among ties

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts packed into runs of about SLICE bytes, longer ones cut between words."""
    rows, run, size = [], [], 0
    for row, data in enumerate(texts):
        for piece in slices(data):
            rows.append(row)
            run.append(piece)
            size += len(piece)
            if size >= SLICE:
                yield rows, run
                rows, run, size = [], [], 0
    if run:
        yield rows, run


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term of the texts. A term is a run of letters and digits, where
    every character beyond ASCII counts as a letter."""
    rows, hashes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
    for numbers, run in _pieces(texts):
        data = np.frombuffer(b" ".join(run), dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = _IN_TERM[data]
        edges = np.flatnonzero(np.diff(inside))
        starts = np.cumsum([0] + [len(piece) + 1 for piece in run[:-1]])
        rows.append(np.array(numbers)[np.searchsorted(starts, edges[::2], side="right") - 1])
        hashes.append(SpanHasher(_CODES[data])(edges[::2], edges[1::2]))
    return np.concatenate(rows), np.concatenate(hashes)


def count_terms(known: np.ndarray):
    """Batches of (doc_id, text) to (doc_id, n_terms, terms, counts): the number of all terms,
    and the places in ``known`` (sorted hashes) of those that it holds, with their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, hashes = term_hashes([encode(text) for text in batch["text"]])
            places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            held = known[places] == hashes
            pairs, counts = np.unique(rows[held] * len(known) + places[held], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, len(batch)) * len(known))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_terms": np.bincount(rows, minlength=len(batch)),
                "terms": np.split((pairs % len(known)).astype(np.int32), cuts),
                "counts": np.split(counts.astype(np.int32), cuts),
            })

    return run


class PostingBlock:
    """Posting lists of one run of documents, in document order, with range-maximum tables."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.n_docs = n_docs
        self.docs, self.impacts = docs[order], impacts[order]
        self.keys = terms[order].astype(np.int64) * n_docs + self.docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        # peaks[k, i]: place of the first highest impact among the 2**k postings from i on
        self.peaks = np.empty((max(1, longest).bit_length(), len(docs)), dtype=np.int32)
        self.peaks[0] = np.arange(len(docs))
        for k in range(1, len(self.peaks)):
            half = 1 << (k - 1)
            self.peaks[k] = self.peaks[k - 1]
            left, right = self.peaks[k - 1, :-half], self.peaks[k - 1, half:]
            self.peaks[k, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)

    def highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the highest impact in each range of postings; any place for an empty one."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        last = len(self.docs) - 1
        left = self.peaks[level, np.minimum(start, last)]
        right = self.peaks[level, np.clip(end - (1 << level), 0, last)]
        return np.where(self.impacts[right] > self.impacts[left], right, left)


def search_block(block: PostingBlock, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: list, k: int) -> None:
    """Merge the block's best documents for one query into ``best``, its ascending list of up
    to k pairs (-score, id). ``ids`` ascends, so an interval's first document has its
    smallest id; that ends the search early among equal scores."""
    intervals: list = []

    def hopeful(bound: int, first: int) -> bool:
        return bound > 0 and (len(best) < k or (-bound, first) < best[-1])

    def offer(firsts: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        top = block.highest(start, end)
        parts = np.where(end > start, block.impacts[top] * weights, 0)
        bounds = parts.sum(axis=1).tolist()
        splits = block.docs[top[np.arange(len(top)), parts.argmax(axis=1)]].tolist()
        for i, (first, bound, split) in enumerate(zip(firsts.tolist(), bounds, splits)):
            if first < block.n_docs and hopeful(bound, int(ids[first])):
                heapq.heappush(intervals, (-bound, int(ids[first]), first, split, start[i], end[i]))

    offer(np.zeros(1, dtype=np.int64), block.starts[terms][None, :], block.starts[terms + 1][None, :])
    while intervals and hopeful(-intervals[0][0], intervals[0][1]):
        taken = [heapq.heappop(intervals) for _ in range(min(SPLITS, len(intervals)))]
        _, _, firsts, splits, start, end = zip(*taken)
        firsts, splits, start, end = np.array(firsts), np.array(splits), np.stack(start), np.stack(end)
        probes = terms.astype(np.int64) * block.n_docs + splits[:, None]
        at = np.searchsorted(block.keys, probes)
        found = np.minimum(at, len(block.keys) - 1)
        held = block.keys[found] == probes
        scores = np.where(held, block.impacts[found] * weights, 0).sum(axis=1)
        for score, split in zip(scores.tolist(), splits.tolist()):
            if hopeful(score, int(ids[split])):
                insort(best, (-score, int(ids[split])))
                del best[k:]
        offer(np.concatenate([firsts, splits + 1]), np.concatenate([start, at + held]), np.concatenate([at, end]))


def search_documents(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, all_terms: int, k: int):
    """Batches of counted documents to (item_id, doc_id, score): the task's best k per query."""

    def blocks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sizes = batch["terms"].str.len().to_numpy()
        run = (np.cumsum(sizes) - sizes) // BLOCK_POSTINGS
        yield from (part for _, part in batch.groupby(run))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list] = [[] for _ in queries]
        for batch in batches:
            for part in blocks(batch.sort_values("doc_id", kind="stable")):
                terms, counts = np.concatenate(part["terms"].to_numpy()), np.concatenate(part["counts"].to_numpy())
                docs = np.repeat(np.arange(len(part)), part["terms"].str.len())
                # Python's integers: the product outgrows 64 bits on large tables
                lengths = np.array([10 + 90 * n * n_docs // max(1, all_terms) for n in part["n_terms"].tolist()])
                tf = counts.astype(np.int64)
                impacts = 1_000_000_000 * tf // (1000 * tf + 8 * lengths[docs])
                if len(terms):
                    block = PostingBlock(terms, docs, impacts, len(weights), len(part))
                    ids = part["doc_id"].to_numpy()
                    for (_, wanted), found in zip(queries, best):
                        search_block(block, ids, wanted, weights[wanted], found, k)
        rows = [(q, doc_id, -score) for (q, _), found in zip(queries, best) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"])

    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents (doc_id, text) with the highest scores
    above 0 for each item (item_id, text), ties by ascending doc_id, a null one last.

    Items are searched in passes of bounded size. Null texts have no terms; items without a
    term that a document holds return no rows. Rows that repeat an item_id form one query of
    all their terms; rows that repeat a doc_id are ranked each on its own."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text")
    wanted = items.select(F.coalesce("item_id", F.lit(LAST_ID)).alias("item_id"), "text")
    asked = wanted.mapInPandas(_item_terms, "item_id long, term long").distinct().transform(materialize, "items")
    passes = -(-asked.count() // QUERY_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        if not block.empty:
            found = found.unionByName(_search_pass(texts, block, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(_given("item_id"), "rank", _given("doc_id"), "score")


def _given(name: str) -> Column:
    """An id, null where LAST_ID stands for it."""
    return F.nullif(F.col(name), F.lit(LAST_ID)).alias(name)


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, hashes = term_hashes([encode(text) for text in batch["text"]])
        yield pd.DataFrame({"item_id": batch["item_id"].to_numpy()[rows], "term": hashes.view(np.int64)})


def _search_pass(texts: DataFrame, asked: pd.DataFrame, k: int) -> DataFrame:
    """The best documents of each task for the items of one pass."""
    known = np.unique(asked["term"].to_numpy().view(np.uint64))
    counted = texts.mapInPandas(
        count_terms(known), "doc_id long, n_terms long, terms array<int>, counts array<int>"
    ).transform(materialize, "terms")
    n_docs, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(known))
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holders[held["term"].to_numpy(dtype=np.int64)] = held["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    places = np.searchsorted(known, asked["term"].to_numpy().view(np.uint64))
    queries = [(int(item_id), wanted.to_numpy()) for item_id, wanted in pd.Series(places).groupby(asked["item_id"])]
    return counted.mapInPandas(search_documents(queries, weights, n_docs, all_terms, k), "item_id long, doc_id long, score long")


def ranked_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
