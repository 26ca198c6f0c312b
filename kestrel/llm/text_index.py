"""Exact duplicates of whole texts through an extendible-hash index on shared files.

Texts are equal when they differ only in the kind and number of white space. The index is
built in four steps, each leaving its table in the shared checkpoint folder:

1. Records: every row's digest, and each distinct text of a batch once, so that a text with
   any number of copies is stored and moved about once per batch.
2. Directory: slots addressed by the leading bits of a text's hash. It starts with one bucket;
   as long as a bucket holds too many hashes, the directory doubles and the bucket splits.
3. Buckets: each owner task takes a range of buckets, reads its records in order of hash,
   chains different texts of equal hash and compares their bytes.
4. Groups: the row that stays and the number of copies of each chained text, joined back to
   the rows by batch-local group, of which none is larger than a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import SPACES, encode
from kestrel.session import materialize
from kestrel.sources.tables import read_table

HASH_BITS = 63
BUCKET_HASHES = 8_192  # distinct hashes that a bucket holds before it splits
LAST_ID = 2**63 - 1  # stands for a null doc_id, which comes last
OWNER_BUCKETS = 4  # neighbouring buckets that one task owns

RECORDS = "doc_id long, text_sha256 string, part long, leads boolean, hash long, text binary, copies long"


def normalised(data: bytes) -> bytes:
    """Every run of white space as one space, also at both ends."""
    words = data.split()
    if not words:
        return b" " if data else b""
    return b" " * (data[0] in SPACES) + b" ".join(words) + b" " * (data[-1] in SPACES)


def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of (doc_id, text) to RECORDS. Equal texts of a batch share a ``part``; the row
    with its smallest doc_id leads it and alone carries hash, text and copies."""
    following = TaskContext.get().partitionId() << 40
    for batch in batches:
        batch = batch.sort_values("doc_id", kind="stable")
        parts: dict[bytes, int] = {}
        texts = [normalised(encode(text)) for text in batch["text"]]
        part = np.array([parts.setdefault(text, len(parts)) for text in texts], dtype=np.int64)
        digests = [hashlib.sha256(text).digest() for text in parts]
        leads = np.zeros(len(batch), dtype=bool)
        leads[np.unique(part, return_index=True)[1]] = True
        hashes = np.array([int.from_bytes(d[:8], "big") >> 1 for d in digests], dtype=np.int64)
        names = np.array([d.hex() for d in digests], dtype=object)
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "text_sha256": names[part],
            "part": part + following,
            "leads": leads,
            "hash": np.where(leads, hashes[part], 0),
            "text": [text if lead else None for text, lead in zip(texts, leads)],
            "copies": np.where(leads, np.bincount(part)[part], 0),
        })
        following += len(parts)


def grow_directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every slot, numbered in slot order. ``counts`` has the hashes per slot of
    the finest directory, a power of two of them. Starting from one bucket, the directory
    doubles while a bucket exceeds the capacity, and only such buckets split."""
    finest = len(counts).bit_length() - 1
    starts = np.zeros(len(counts), dtype=bool)
    starts[0] = True
    for depth in range(finest):
        width = len(counts) >> depth
        totals = counts.reshape(-1, width).sum(axis=1)
        whole = starts.reshape(-1, width)[:, 0] & (totals > capacity)
        split = np.flatnonzero(whole) * width
        if not len(split):
            break
        starts[split + width // 2] = True
    return np.cumsum(starts) - 1


def chain_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records in order of hash to (part, hash, link): equal texts of one hash get the same
    link of its chain, found by comparing bytes. Only the current chain is held."""
    current, chain = None, []
    for batch in batches:
        links = []
        for value, text in zip(batch["hash"].tolist(), batch["text"]):
            text = bytes(text)
            if value != current:
                current, chain = value, []
            if text not in chain:
                chain.append(text)
            links.append(chain.index(text))
        yield pd.DataFrame({"part": batch["part"], "hash": batch["hash"], "link": links})


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per row of (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays. A null text counts as empty. Null
    doc_ids come last: they stay only where the whole group has none. Of rows that repeat
    both doc_id and text, one stays. ``text_sha256`` is taken of the normalised text."""
    spark = docs.sparkSession
    named = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id")
    rows = docs.select(named, "text").mapInPandas(records, RECORDS).transform(materialize, "records")
    heads = rows.where("leads").select("part", "hash", "text", "doc_id", "copies")

    stored = heads.count()
    finest = max(0, int(stored // BUCKET_HASHES).bit_length() + 1)
    slot = F.shiftright("hash", HASH_BITS - finest).cast("int")
    held = heads.select("hash").distinct().groupBy(slot.alias("slot")).count().toPandas()
    counts = np.zeros(1 << finest, dtype=np.int64)
    counts[held["slot"].to_numpy(dtype=np.int64)] = held["count"]
    buckets = grow_directory(counts, BUCKET_HASHES)
    directory = spark.createDataFrame(list(enumerate((buckets // OWNER_BUCKETS).tolist())), "slot int, owner int")

    owners = int(buckets[-1]) // OWNER_BUCKETS + 1
    dealt = heads.withColumn("slot", slot).join(F.broadcast(directory), "slot").select("owner", "hash", "part", "text")
    chained = (
        dealt.repartitionById(owners, "owner").sortWithinPartitions("hash")
        .mapInPandas(chain_texts, "part long, hash long, link int")
        .transform(materialize, "buckets")
    )

    placed = chained.join(heads.select("part", "doc_id", "copies"), "part")
    groups = placed.groupBy("hash", "link").agg(F.min(F.struct("doc_id", "part")).alias("keep"), F.sum("copies").alias("group_size"))
    parts = chained.join(groups, ["hash", "link"]).select("part", "keep", "group_size")
    return rows.join(parts, "part").select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"),
        F.nullif("keep.doc_id", F.lit(LAST_ID)).alias("keep_id"),
        "group_size",
        (F.col("leads") & (F.col("keep.part") == F.col("part"))).alias("kept"),
        "text_sha256",
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the documents table."""
    return equal_texts(read_table(spark, data_dir, "documents"))
