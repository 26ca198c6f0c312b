"""Removal of passages that repeat across the corpus, by runs of neighbouring lines.

A run is the shortest stretch of lines that reaches PASSAGE_WORDS words, from each line on and
up to each line. Any repeated passage of so many words is covered by the runs inside it,
however its lines are cut and whatever stands around it. Runs are matched by hash and compared
byte by byte with the occurrence that stays. A lone short line that many texts share stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import SpanHasher, encode
from kestrel.session import materialize
from kestrel.sources.tables import read_table

PASSAGE_WORDS = 30  # least words in a row that count as a repeated passage
FOUND = "__repeated_runs"


def runs_of(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First lines and ends of the shortest runs of PASSAGE_WORDS words from and up to each line."""
    words = np.cumsum([0] + [len(line.split()) for line in lines])
    ends = np.searchsorted(words, words[:-1] + PASSAGE_WORDS)
    starts = np.searchsorted(words, words[1:] - PASSAGE_WORDS, side="right") - 1
    at = np.arange(len(lines))
    onward, back = ends <= len(lines), starts >= 0
    runs = np.concatenate([np.stack([at[onward], ends[onward]], axis=1), np.stack([starts[back], at[back] + 1], axis=1)])
    return tuple(np.unique(runs, axis=0).T) if len(runs) else (at[:0], at[:0])


def fewest_runs(runs: list) -> list:
    """As few of the repeated runs as cover the same lines. A run counts from its line ``since``."""
    chosen, covered, best = [], 0, None
    for run in sorted(runs, key=lambda r: (r["since"], r["end"])):
        if best is not None and run["since"] > covered:
            chosen.append(best)
            covered, best = best["end"], None
        covered = max(covered, run["since"]) if best is None else covered
        if run["end"] > (covered if best is None else best["end"]):
            best = run
    return chosen if best is None else [*chosen, best]


def remove_passages(text: str | None, repeats: list | None) -> tuple[str | None, int]:
    """The text without repeated passages, and how many lines went. ``repeats`` has a run's
    first line, the line since which it may go, and the bytes of the occurrence that stays."""
    if text is None or repeats is None or not len(repeats):
        return text, 0
    lines = encode(text).split(b"\n")
    again = [False] * len(lines)
    for repeat in repeats:
        data = bytes(repeat["bytes"])
        end = repeat["start"] + data.count(b"\n") + 1
        if b"\n".join(lines[repeat["start"] : end]) == data:
            again[repeat["since"] : end] = [True] * (end - repeat["since"])
    kept, removed = [], 0
    for repeated, run in groupby(zip(again, lines), key=lambda x: x[0]):
        run = [line for _, line in run]
        if repeated and sum(len(line.split()) for line in run) >= PASSAGE_WORDS:
            removed += len(run)
        else:
            kept.extend(run)
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), removed


def _all_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text in batch["text"]:
            lines = encode(text).split(b"\n")
            starts, ends = runs_of(lines)
            hashes = SpanHasher(np.array([xxhash.xxh3_64_intdigest(line) for line in lines], dtype=np.uint64))(starts, ends)
            found.append((starts, ends, hashes.view(np.int64)))
        if found:
            starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
            ids = batch["doc_id"].repeat([len(f[0]) for f in found]).to_numpy()
            yield pd.DataFrame({"doc_id": ids, "start": starts, "end": ends, "hash": hashes})


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["start", "since", "hash", "keeper_id", "keeper_start", "keeper_end"]
    for batch in batches:
        rows = [(doc_id, *[run[c] for c in columns]) for doc_id, runs in zip(batch["doc_id"], batch["runs"]) for run in fewest_runs(runs)]
        yield pd.DataFrame(rows, columns=["doc_id", *columns])


def _originals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            lines = encode(text).split(b"\n")
            rows += [(w["hash"], b"\n".join(lines[w["keeper_start"] : w["keeper_end"]])) for w in wanted]
        yield pd.DataFrame(rows, columns=["hash", "bytes"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text and any others) with repeated passages
    taken out of the text, and ``removed_lines``.

    Of each passage the occurrence with the smallest doc_id, and there the first, stays. A
    text that consists of repeated passages becomes empty; its row stays. Null texts stay
    null. Rows that repeat a doc_id and its text count as one document. Rows with a null
    doc_id are left as they are."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    runs = texts.mapInPandas(_all_runs, f"doc_id {id_type}, start int, end int, hash long").transform(materialize, "runs")
    place = F.struct("doc_id", "start")
    keepers = runs.groupBy("hash").agg(F.min(place).alias("keeper"), F.max(place).alias("last")).where("keeper < last")
    # An occurrence that overlaps the one that stays, in the same text, may go from its end on.
    length = F.col("end") - F.col("start")
    kept_end = F.col("keeper.start") + length
    since = F.when(F.col("doc_id") == F.col("keeper.doc_id"), F.greatest("start", kept_end)).otherwise(F.col("start"))
    run = F.struct(
        "start", "end", since.alias("since"), "hash", F.col("keeper.doc_id").alias("keeper_id"), F.col("keeper.start").alias("keeper_start"), kept_end.alias("keeper_end")
    )
    chosen = (
        runs.join(keepers, "hash")
        .where(place != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set(run).alias("runs"))
        .mapInPandas(_chosen, f"doc_id {id_type}, start int, since int, hash long, keeper_id {id_type}, keeper_start int, keeper_end int")
        .transform(materialize, "chosen")
    )
    wanted = chosen.groupBy(F.col("keeper_id").alias("doc_id")).agg(F.collect_set(F.struct("hash", "keeper_start", "keeper_end")).alias("wanted"))
    originals = texts.join(wanted, "doc_id").select("text", "wanted").mapInPandas(_originals, "hash long, bytes binary").dropDuplicates(["hash"])
    repeats = (
        chosen.join(originals, "hash")
        .groupBy(F.col("doc_id").alias(f"{FOUND}_id"))
        .agg(F.collect_list(F.struct("start", "since", "bytes")).alias(FOUND))
    )

    @F.pandas_udf("text string, removed int")
    def cleaned(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remove_passages(t, f) for t, f in zip(text, found)], columns=["text", "removed"])

    joined = docs.join(repeats, F.col("doc_id") == F.col(f"{FOUND}_id"), "left").withColumn(FOUND, cleaned("text", FOUND))
    columns = [F.col(f"{FOUND}.text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.col(f"{FOUND}.removed").alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
