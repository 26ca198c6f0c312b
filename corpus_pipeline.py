"""From raw documents to token ids of a training mix, in five stages.

Each stage takes the documents that the one before it kept, and writes what it keeps itself.
Decisions are applied by a number that each row has of its own, so rows that repeat a doc_id or
have none are documents like others. Beside that number the given columns travel as one, so
their names can't clash with those of a stage.

A null text counts as empty and fails the quality rules. An empty table passes all stages.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.jaccard_join import similar_groups
from kestrel.llm.line_chunks import remove_repeated_passages
from kestrel.llm.mixing import WORD, document_sizes, mix_documents, word_targets
from kestrel.llm.quality_rules import MIN_WORDS, judge_documents
from kestrel.llm.sentence_pieces import encode_texts, model_path
from kestrel.session import materialize
from kestrel.sources.tables import read_table


NUMBER = "row_number_in_corpus"


def packed(docs: DataFrame) -> DataFrame:
    """The documents as (``row``, NUMBER)."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != NUMBER]).alias("row"), NUMBER)


def number_rows(docs: DataFrame) -> DataFrame:
    """Adds NUMBER, from 0 in the order of doc_id, null last, unless the rows have it already.
    Written once, so every later read sees the same numbers."""
    if NUMBER in docs.columns:
        return docs
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    written = packed(ordered.withColumn(NUMBER, F.monotonically_increasing_id())).transform(materialize, "numbered")
    # The upper bits hold the partition; what came before it makes numbers independent of the cuts.
    part = F.shiftright(NUMBER, 33)
    counts = sorted(written.groupBy(part.alias("part")).count().collect())
    before = [(row["part"], n) for row, n in zip(counts, accumulate([row["count"] for row in counts], initial=0))]
    offsets = docs.sparkSession.createDataFrame(before, "part long, before long")
    place = F.col("before") + F.col(NUMBER).bitwiseAND(F.lit((1 << 33) - 1))
    return written.join(F.broadcast(offsets), part == F.col("part")).select("row.*", place.alias(NUMBER))


def by_number(docs: DataFrame) -> DataFrame:
    """The documents with their numbers as doc_id."""
    return docs.drop("doc_id").withColumnRenamed(NUMBER, "doc_id")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    docs = number_rows(docs)
    kept = judge_documents(by_number(docs)).where("kept").select(F.col("doc_id").alias(NUMBER))
    return docs.join(kept, NUMBER, "left_semi")


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes repeated passages out of the texts. A document that loses some, and has too few
    words left to pass the quality rules, goes; a text without repeated passages stays as it is."""
    docs = number_rows(docs)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    texts = docs.select(F.col(NUMBER).alias("doc_id"), "text", others.alias("row"))
    cleaned = remove_repeated_passages(texts)
    enough = F.regexp_count("text", F.lit(WORD)) >= MIN_WORDS
    left = cleaned.where((F.coalesce("removed_lines", F.lit(0)) == 0) | enough)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*[changed.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    docs = number_rows(docs)
    kept = similar_groups(by_number(docs)).where("doc_id = component_id").select(F.col("doc_id").alias(NUMBER))
    return docs.join(kept, NUMBER, "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents until sources have their target shares of words. Copies
    are rows of their own, so the numbers go."""
    docs = number_rows(docs)
    sizes = document_sizes(by_number(docs))
    copies = mix_documents(sizes, word_targets(sizes)).where("copies > 0").select(F.col("doc_id").alias(NUMBER), "copies")
    repeated = packed(docs).join(copies, NUMBER).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_texts(docs, model_path())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_passages),
    ("n-gram Jaccard join", keep_one_per_group),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, data_dir).transform(materialize, "documents")
    return docs
