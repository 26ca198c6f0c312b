"""Toxic texts by a support vector machine on a subsequence string kernel.

Two words are similar if they share letter triples in order, where each letter skipped inside
a triple halves its weight. Inserted characters, gaps and endings therefore cost little. The
kernel is approximated from landmark words (Nyström), and a linear machine is trained in that
space. As the kernel is a product of triple weights, the trained machine folds into one weight
per triple, so scoring a word costs the same for any number of landmarks.

Labels belong to texts, not words. Each toxic text is explained by a witness word that clean
texts lack; witnesses are the positive examples. A sentence, and a text, is as toxic as its worst word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import encode
from kestrel.sources.tables import read_table

DECAY = 0.5
REACH = 5  # letters from the first to the last of a triple
PAIRS = [(i, j) for j in range(2, REACH + 1) for i in range(1, j)]
WEIGHTS = np.array([DECAY ** (j - 2) for _, j in PAIRS])
LONGEST = 16  # letters per word; longer ones are read through overlapping windows
SPELLED = 4  # single letters in a row that are also read as one word
LANDMARKS = 200
CACHED_WORDS = 1_000_000
START = 31  # code in front of a word

_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[128:192] = 27 + np.arange(64) % 4  # second bytes stand for letters outside a to z


def letters(word: bytes) -> bytes:
    """Letter codes of a lower-cased word; everything else is skipped."""
    codes = _LETTERS[np.frombuffer(word, dtype=np.uint8)]
    return codes[codes > 0].tobytes()


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(words, triples) codes of letter triples and their weights, scaled to unit length per
    word. Words are letter codes, at most LONGEST long."""
    width = LONGEST + 1 + REACH
    padded = np.zeros((len(words), width), dtype=np.int64)
    for k, word in enumerate(words):
        padded[k, 0] = START
        padded[k, 1 : len(word) + 1] = np.frombuffer(word, dtype=np.uint8)
    n = LONGEST + 1
    first = padded[:, :n]
    codes = np.stack([(first << 10) | (padded[:, i : i + n] << 5) | padded[:, j : j + n] for i, j in PAIRS], axis=2)
    there = np.stack([padded[:, j : j + n] > 0 for _, j in PAIRS], axis=2)
    weights = np.where(there, WEIGHTS, 0.0).reshape(len(words), -1)
    length = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return codes.reshape(len(words), -1), weights / np.maximum(length, 1e-9)


def fold(words: list[bytes], factors: np.ndarray) -> np.ndarray:
    """Weight per triple of a sum of kernels against the given words."""
    codes, weights = triples(words)
    return np.bincount(codes.ravel(), weights=(weights * factors[:, None]).ravel(), minlength=1 << 15)


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    codes, weights = triples(words)
    columns = [(fold([mark], np.ones(1))[codes] * weights).sum(axis=1) for mark in landmarks]
    return np.stack(columns, axis=1)


def train_machine(positive: list[bytes], negative: list[bytes], epochs: int = 400) -> tuple[np.ndarray, float]:
    """Triple weights and bias of a class-balanced linear machine (squared hinge) in Nyström space."""
    marks = positive[: LANDMARKS // 2] + negative[: LANDMARKS // 2]
    inner = kernel(marks, marks)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = kernel(positive + negative, marks) @ root
    y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
    cost = np.where(y > 0, 0.5 / len(positive), 0.5 / len(negative))
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    ridge = np.append(np.full(x.shape[1], 1e-4), 1e-8)
    for _ in range(epochs):
        short = 1 - y * (design @ w) > 0
        a = design[short] * cost[short, None]
        new = np.linalg.solve(a.T @ design[short] + np.diag(ridge), a.T @ y[short])
        if np.abs(new - w).max() < 1e-9:
            break
        w = w + 0.7 * (new - w)
    return fold(marks, root @ w[:-1]), float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Triple weights, bias and the calibration (slope, offset); without weights, every text
    scores ``prior``."""

    weights: np.ndarray | None
    bias: float
    calibration: tuple[float, float]
    prior: float


class WordScorer:
    """Decision values of texts, remembering the words it has met."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.known: dict[bytes, int] = {}
        self.values = np.empty(0)
        self.single = np.empty(0, dtype=np.uint8)

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Decision value per word of letter codes: that of its worst window."""
        parts, owner = [], []
        for k, word in enumerate(words):
            for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
                parts.append(word[at : at + LONGEST])
                owner.append(k)
        values = np.empty(len(parts))
        for at in range(0, len(parts), 5000):
            codes, weights = triples(parts[at : at + 5000])
            values[at : at + 5000] = (self.weights[codes] * weights).sum(axis=1) + self.bias
        out = np.full(len(words), -np.inf)
        np.maximum.at(out, np.array(owner, dtype=np.int64), values)
        return out

    def texts(self, texts: list[str | None]) -> np.ndarray:
        """Largest decision value in each text; the value of an empty word where there is none."""
        if len(self.known) > CACHED_WORDS:
            self.__init__(self.weights, self.bias)
        known, before = self.known, len(self.known)
        rows = []
        for text in texts:
            words = encode(text).lower().split()
            rows.append(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64))
        fresh = [letters(w) for w in list(known)[before:]]
        self.values = np.concatenate([self.values, self.score_words(fresh)])
        self.single = np.concatenate([self.single, np.array([w[0] if len(w) == 1 else 0 for w in fresh], dtype=np.uint8)])
        nothing = self.score_words([b""])[0]
        out = np.array([self.values[r].max() if len(r) else nothing for r in rows])
        for k, row in enumerate(rows):
            spelled = self._spelled(self.single[row])
            if spelled:
                out[k] = max(out[k], self.score_words(spelled).max())
        return out

    @staticmethod
    def _spelled(single: np.ndarray) -> list[bytes]:
        """Runs of at least SPELLED one-letter words, joined."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], single > 0, [False]]).astype(np.int8)))
        return [single[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]) if b - a >= SPELLED]


def pick_witnesses(toxic: list[list[bytes]]) -> list[bytes]:
    """Words that explain the toxic texts, by greedy cover: the word of most unexplained texts
    comes first, until no word explains two. Words in the same texts as a better one, such as
    the rest of a copied text, are never needed."""
    left = [set(words) for words in toxic]
    picked = []
    while left:
        counts = Counter(w for words in left for w in words)
        if not counts:
            break
        best, times = min(counts.items(), key=lambda x: (-x[1], x[0]))
        if times < 2:
            break
        picked.append(best)
        left = [words for words in left if best not in words]
    return picked


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic slope and offset of decision values, with a slight pull to a slope of 4."""
    x = np.column_stack([values, np.ones(len(values))])
    w, centre, ridge = np.array([4.0, 0.0]), np.array([4.0, 0.0]), np.diag([0.05, 0.05])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ (w - centre))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame, max_texts: int = 16_000, max_words: int = 4_000) -> ToxicityModel:
    """Fit on (doc_id, text, label 0/1). At most ``max_texts`` texts take part, drawn by a hash
    of the id; four fifths give witnesses and ``max_words`` clean words, the rest calibrates."""
    draw = F.xxhash64(F.col("doc_id").cast("string"))
    rows = labelled.where(F.col("label").isin(0, 1)).select("doc_id", "text", F.col("label").cast("int").alias("label"), draw.alias("draw"))
    cut = rows.select("draw").orderBy("draw").limit(max_texts).agg(F.max("draw")).first()[0]
    if cut is None:
        return ToxicityModel(None, 0.0, (0.0, 0.0), 0.5)
    sample = rows.where(F.col("draw") <= cut).withColumn("fifth", F.pmod("draw", F.lit(5)))
    prior = float(sample.agg(F.avg("label")).first()[0])

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({letters(w)[:LONGEST] for w in encode(t).lower().split()} - {b""}) for t in batch["text"]]
            sizes = [len(f) for f in found]
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes), "label": np.repeat(batch["label"].to_numpy(), sizes), "word": [w for f in found for w in f]})

    kind = labelled.schema["doc_id"].dataType.simpleString()
    words = sample.where("fifth > 0").select("doc_id", "label", "text").mapInPandas(distinct_words, f"doc_id {kind}, label int, word binary")
    table = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    telling = table.where("toxic >= 2 and toxic >= 0.9 * texts").select("word")
    by_text = words.where("label = 1").join(telling, "word").groupBy("doc_id").agg(F.collect_list("word").alias("words"))
    positive = pick_witnesses([[bytes(w) for w in r.words] for r in by_text.select("words").toLocalIterator()])
    clean = table.where("toxic <= 0.5 * texts and length(word) > 1")
    common = clean.orderBy(F.desc("texts"), "word").limit(max_words // 2).select("word")
    others = clean.orderBy(F.xxhash64("word"), "word").limit(max_words // 2).select("word")
    negative = [bytes(r.word) for r in others.union(common).distinct().orderBy(F.xxhash64("word"), "word").collect()]
    if not positive or not negative:
        return ToxicityModel(None, 0.0, (0.0, 0.0), prior)
    weights, bias = train_machine(positive, negative)
    raw = ToxicityModel(weights, bias, (1.0, 0.0), prior)
    seen = decision_values(sample.where("fifth = 0"), raw, keep="label").select("value", "label").toPandas()
    if seen["label"].nunique() < 2:
        return ToxicityModel(weights, bias, (4.0, 0.0), prior)
    return ToxicityModel(weights, bias, _calibrate(seen["value"].to_numpy(), seen["label"].to_numpy()), prior)


def decision_values(docs: DataFrame, model: ToxicityModel, keep: str = "doc_id") -> DataFrame:
    """(keep, value): the machine's value of each whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = WordScorer(model.weights, model.bias)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                yield pd.DataFrame({keep: part[keep].to_numpy(), "value": scorer.texts(list(part["text"]))})

    return docs.select(keep, "text").mapInPandas(run, f"{keep} {docs.schema[keep].dataType.simpleString()}, value double")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each input row; null and empty texts score as a text without any
    telling word. Only the text enters the score."""
    if model.weights is None:
        return docs.select("doc_id", F.lit(model.prior).alias("score"))
    slope, offset = model.calibration
    return decision_values(docs, model).select("doc_id", (1 / (1 + F.exp(-(F.col("value") * slope + offset)))).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels.

    Returns doc_id, held_out (the document's label took no part), score (0 to 1, higher for
    toxic text) and predicted (1 from a score of 0.7)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit(docs.join(labels.where(~held_out), "doc_id"))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
