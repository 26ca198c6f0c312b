"""Text quality from compressed sizes under dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled lines, one per class. A text that
resembles the good lines compresses better with the good dictionary. The difference of
the two compressed sizes, normalised by their sum, and the compressed share of the text
itself (repetition compresses too well under either) enter a logistic calibration.

Fitting uses a bounded sample of labelled texts; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import encode, slices
from kestrel.sources.tables import read_table

PIECE = 1000  # bytes compressed at once
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionary bytes per class and the calibration. Without both classes in the sample
    there are no dictionaries and every text scores the prior."""

    dictionaries: tuple[bytes, bytes] | None
    weights: tuple[float, ...]
    prior: float


def build_dictionary(lines: list[bytes]) -> bytes:
    """A trained dictionary, or the lines themselves when there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, lines).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(lines)[-DICTIONARY_BYTES:]


def compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for data in dictionaries:
        known = zstandard.ZstdCompressionDict(data)
        known.precompute_compress(level=LEVEL)
        out.append(
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return out


def size_features(text: str | None, pair: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """(bad - good) / (bad + good) compressed bytes, and the log of the compressed share.
    Both are damped for short texts; an empty text gives the neutral (0, log 0.4)."""
    bad = good = length = 0
    for piece in slices(encode(text), PIECE):
        bad += len(pair[0].compress(piece))
        good += len(pair[1].compress(piece))
        length += len(piece)
    return (bad - good) / (bad + good + 50), float(np.log((good + 20) / (length + 50)))


def _design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features[:, 0] * 20, features[:, 1] * 4])


def calibrate(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    x = _design(features)
    ridge = np.diag([1e-6, penalty, penalty])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(labelled: DataFrame, max_texts: int = 16_000, max_lines: int = 8_000) -> CompressionModel:
    """Fit on columns (doc_id, text, label 0/1). At most ``max_texts`` texts take part, drawn
    by a hash of the id: half of them give at most ``max_lines`` lines per class to the
    dictionaries, the other half calibrates. Rows without a label are ignored. Lines that
    several texts share say nothing about quality and are left out."""
    rows = labelled.where(F.col("label").isin(0, 1)).select(
        "text", F.col("label").cast("int").alias("label"), F.xxhash64(F.col("doc_id").cast("string")).alias("draw")
    )
    cut = rows.select("draw").orderBy("draw").limit(max_texts).agg(F.max("draw")).first()[0]
    if cut is None:
        return CompressionModel(None, (), 0.5)
    sample = rows.where(F.col("draw") <= cut).withColumn("half", F.pmod(F.col("draw"), F.lit(2)))
    piece = F.explode(F.flatten(F.transform(F.split("text", "\n"), lambda x: F.regexp_extract_all(x, F.lit(f".{{1,{PIECE}}}"), F.lit(0)))))
    lines = (
        sample.where("half = 0").select("label", piece.alias("line")).groupBy("label", "line").count().where("count = 1")
    )
    picked = [
        [encode(r.line) for r in lines.where(F.col("label") == k).orderBy(F.xxhash64("line"), "line").limit(max_lines).collect()]
        for k in (0, 1)
    ]
    rest = sample.where("half = 1")
    if not all(picked):
        prior = sample.agg(F.avg("label")).first()[0]
        return CompressionModel(None, (), float(prior))
    dictionaries = (build_dictionary(picked[0]), build_dictionary(picked[1]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = compressors(dictionaries)
        for batch in batches:
            found = np.array([size_features(t, pair) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"label": batch["label"], "a": found[:, 0], "b": found[:, 1]})

    seen = rest.select("text", "label").mapInPandas(measure, "label int, a double, b double").toPandas()
    if seen["label"].nunique() < 2:
        return CompressionModel(None, (), float(sample.agg(F.avg("label")).first()[0]))
    weights = calibrate(seen[["a", "b"]].to_numpy(), seen["label"].to_numpy())
    return CompressionModel(dictionaries, tuple(map(float, weights)), float(seen["label"].mean()))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, score) for each input row, repeated rows included; a null text scores as an
    empty one. Only the text enters the score."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = compressors(model.dictionaries) if model.dictionaries else None
        for batch in batches:
            if pair is None or not len(batch):
                scores = np.full(len(batch), model.prior)
            else:
                features = np.array([size_features(t, pair) for t in batch["text"]]).reshape(-1, 2)
                scores = 1 / (1 + np.exp(-np.clip(_design(features) @ np.array(model.weights), -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels.

    Returns doc_id, held_out (the document's label took no part), score (0 to 1, higher for
    better text) and predicted (1 from a score of 0.3)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(docs.join(labels.where(~held_out), "doc_id"))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
