"""Log-probabilities of whole texts under a gated recurrent language model.

Tokens are lower-cased words and one end mark per text. Word counts cover the whole training
corpus. The most frequent words have learnt representations; the others fall into classes by
count, within which a word's share follows its count, and words never seen form one class.

The counts are too many for one machine, so texts are numbered in blocks of bounded size, with
a vocabulary each, and a block gets the counts of its own words only. Tasks train the network
on all of their texts, dealt over the rounds, and their weights are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.gated_network import CLASS_WORDS, Weights, initial_weights, score, train
from kestrel.llm.text import encode, word_hashes
from kestrel.session import materialize
from kestrel.sources.tables import read_table

BLOCK_BYTES = 24_000_000  # of text, after which a task begins a new block
WORDS = 48 * CLASS_WORDS  # words with their own representation, the end mark included
COUNT_CLASSES = 48  # class k holds counts of k binary digits
ROUNDS = 3
END = 0  # stands for the end mark among word hashes


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts in order, and the number per text."""
    parts = [np.append(word_hashes(encode(t).lower()), np.uint64(END)) for t in texts]
    return np.concatenate(parts).view(np.int64), np.array([len(p) for p in parts])


def number_words(docs: DataFrame) -> DataFrame:
    """Texts as codes into their block's vocabulary, and one row per block with the vocabulary
    itself: word hashes and their counts in the training texts, which may be 0."""

    def block_rows(held: list[tuple[pd.DataFrame, np.ndarray, np.ndarray]], block: int) -> Iterator[pd.DataFrame]:
        rows, tokens, lengths = zip(*held)
        rows, lengths = pd.concat(rows), np.concatenate(lengths)
        codes, words = pd.factorize(np.concatenate(tokens))
        codes = codes.astype(np.int32)
        counts = np.bincount(codes[np.repeat(rows["training"].to_numpy(dtype=bool), lengths)], minlength=len(words))
        texts = rows.assign(codes=np.split(codes, np.cumsum(lengths)[:-1]))
        yield texts.assign(block=block, words=None, counts=None)[COLUMNS]
        yield pd.DataFrame({"doc_id": [None], "training": [None], "codes": [None], "block": [block], "words": [words], "counts": [counts]})[COLUMNS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A repeated task numbers its blocks as before, so its output stays consistent.
        block, held, size = TaskContext.get().partitionId() << 24, [], 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                held.append((part[["doc_id", "training"]], *_tokens(part["text"])))
                size += int(part["text"].str.len().sum())
                if size >= BLOCK_BYTES:
                    yield from block_rows(held, block)
                    block, held, size = block + 1, [], 0
        if held:
            yield from block_rows(held, block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"block long, doc_id {kind}, training boolean, codes array<int>, words array<long>, counts array<long>")


COLUMNS = ["block", "doc_id", "training", "codes", "words", "counts"]


def _digits(counts: np.ndarray) -> np.ndarray:
    """Binary digits of each count; 0 has none."""
    return np.frexp(counts.astype(float))[1] * (counts > 0)


def training_stream(texts: list[np.ndarray], fresh: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of whole texts in a row, and 0 where a text begins (else 1). The targets
    at a text's ``fresh`` places are one class lower than their ids."""
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    targets = np.concatenate(texts)
    inputs, going = np.roll(targets, 1), np.ones(len(targets), dtype=np.int8)
    targets[np.concatenate([places + at for places, at in zip(fresh, begins)])] -= 1
    inputs[begins], going[begins] = END, 0
    return inputs, targets, going


def _encode_block(texts: pd.DataFrame, known: np.ndarray, own: np.ndarray, shares: np.ndarray, total: int, types: int) -> pd.DataFrame:
    """Ids of each text, its log-share inside the count classes, its base score and where its
    training targets differ. ``known`` has the count and ``own`` the id, or -1, of each word of the block."""
    codes, lengths = np.concatenate(texts["codes"].to_numpy()), texts["codes"].str.len().to_numpy()
    ends = np.cumsum(lengths)
    starts = ends - lengths
    ids = np.where(own >= 0, own, WORDS + _digits(known))
    # In training a word is met as if it had been counted once less, which may be a class lower.
    lower = (own < 0) & (_digits(np.maximum(known - 1, 0)) < _digits(known))
    inside = np.where(own >= 0, 0.0, np.log10((known + 1) / shares[_digits(known)]))
    base = np.log10((known + 1) / (total + types + 1))
    rows = np.split(ids[codes].astype(np.int16), ends[:-1])
    fresh = [np.flatnonzero(lower[c]).astype(np.int32) if t else None for c, t in zip(texts["codes"], texts["training"])]
    return pd.DataFrame(
        {
            "doc_id": texts["doc_id"].to_numpy(),
            "training": texts["training"].to_numpy(),
            "ids": rows,
            "fresh": fresh,
            "inside": np.add.reduceat(inside[codes], starts),
            "base_score": np.add.reduceat(base[codes], starts),
            "n_known": np.add.reduceat((known > 0)[codes].astype(np.int64), starts),
            "n_tokens": lengths,
        }
    )


def _pack(weights: Weights) -> bytes:
    return np.concatenate([w.ravel() for w in weights.values()]).astype(np.float32).tobytes()


def _unpack(data: np.ndarray, like: Weights) -> Weights:
    edges = np.cumsum([w.size for w in like.values()])[:-1]
    return {k: part.reshape(like[k].shape) for k, part in zip(like, np.split(data, edges))}


def _local_training(weights: Broadcast, turn: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Trains a copy of the weights on a task's texts of this round."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained, tokens = weights.value, 0
        for batch in batches:
            part = batch.iloc[turn::ROUNDS]
            if len(part):
                stream = training_stream(list(part["ids"]), list(part["fresh"]))
                trained = train(trained, *stream)
                tokens += len(stream[0])
        if tokens:
            yield pd.DataFrame({"tokens": [float(tokens)], "weights": [_pack(trained)]})

    return run


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, tokens = 0.0, 0.0
    for batch in batches:
        for n, data in zip(batch["tokens"], batch["weights"]):
            total, tokens = total + n * np.frombuffer(data, dtype=np.float32).astype(float), tokens + n
    if tokens:
        yield pd.DataFrame({"tokens": [tokens], "weights": [(total / tokens).astype(np.float32).tobytes()]})


def train_rounds(texts: DataFrame, weights: Weights) -> Weights:
    """Rounds of local training per task with averaged weights in between. Averages are taken
    over a few streams first, so the driver gets a fixed number of weight vectors."""
    kind = "tokens double, weights binary"
    for turn in range(ROUNDS):
        local = _local_training(texts.sparkSession.sparkContext.broadcast(weights), turn)
        parts = texts.mapInPandas(local, kind).repartition(8).mapInPandas(_average, kind).collect()
        if parts:
            n = sum(p.tokens for p in parts)
            mean = sum(np.frombuffer(p.weights, dtype=np.float32).astype(float) * (p.tokens / n) for p in parts)
            weights = _unpack(mean.astype(np.float32), weights)
    return weights


def text_log_probabilities(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every whole text of (doc_id, text); rows where ``training`` holds are learnt from.

    Returns doc_id, training, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 under add-one word counts) and score (log10 under the network). Null and
    empty texts consist of the end mark. Repeated rows are texts like others. Without training
    rows every word is unseen, and the network keeps its initial weights."""
    spark = docs.sparkSession
    numbered = number_words(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))).transform(materialize, "numbered")
    texts = numbered.where("words is null").select("block", "doc_id", "training", "codes")
    found = numbered.where("words is not null").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "of"))
    found = found.select("block", "at", F.col("of.words").alias("word"), F.col("of.counts").alias("n"))
    seen = found.where("n > 0").groupBy("word").agg(F.sum("n").alias("total")).transform(materialize, "totals")
    top = seen.where(F.col("word") != END).orderBy(F.desc("total"), "word").limit(WORDS - 1).collect()
    by_digits = seen.groupBy(F.length(F.bin("total")).alias("digits")).agg(F.sum("total").alias("tokens"), F.count("*").alias("types")).collect()
    ended = texts.where("training").count()

    tokens, types = np.zeros(COUNT_CLASSES, dtype=np.int64), np.zeros(COUNT_CLASSES, dtype=np.int64)
    for row in by_digits:
        tokens[row.digits], types[row.digits] = row.tokens, row.types
    total, distinct = int(tokens.sum()), int(types.sum())
    head_counts = np.array([ended] + [r.total for r in top], dtype=np.int64)
    own = _digits(head_counts[head_counts > 0])
    np.subtract.at(tokens, own, head_counts[head_counts > 0])
    np.subtract.at(types, own, 1)
    # Inside a class each word weighs its count plus one; unseen words count as one type.
    shares = np.maximum(tokens + types, 1).astype(float)
    head = pd.Series(np.arange(len(head_counts)), index=[END] + [r.word for r in top])
    counts = np.zeros(WORDS + COUNT_CLASSES)
    counts[: len(head_counts)] = head_counts
    counts[WORDS:] = tokens
    counts[WORDS] = tokens[1]  # each word seen once was new when it came, so as many new ones are expected
    counts = counts[: WORDS + 1 + max([1, *np.flatnonzero(tokens)])]  # no word is in a class above

    def encode_block(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("at")
        own = head.reindex(words["word"], fill_value=-1).to_numpy()
        return _encode_block(rows, words["total"].to_numpy(), own, shares, total, distinct)

    kind = docs.schema["doc_id"].dataType.simpleString()
    told = found.select(F.col("block").alias("of_block"), "at", "word").join(seen, "word", "left").select("of_block", "at", "word", F.coalesce("total", F.lit(0)).alias("total"))
    arrays = "ids array<smallint>, fresh array<int>"
    sums = "inside double, base_score double, n_known long, n_tokens long"
    encoded = (
        texts.groupBy("block")
        .cogroup(told.groupBy("of_block"))
        .applyInPandas(encode_block, f"doc_id {kind}, training boolean, {arrays}, {sums}")
        .transform(materialize, "encoded")
    )
    weights = spark.sparkContext.broadcast(train_rounds(encoded.where("training").select("ids", "fresh"), initial_weights(counts, WORDS)))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                logs = score(weights.value, list(batch["ids"]), END) / np.log(10)
                yield batch.drop(columns=["ids", "inside"]).assign(score=logs + batch["inside"])

    columns = ["doc_id", "training", "n_tokens", "n_known", "base_score"]
    scored = encoded.select(*columns, "ids", "inside").mapInPandas(
        apply, f"doc_id {kind}, training boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_log_probabilities(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
