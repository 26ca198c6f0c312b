"""Documents that share most of their word n-grams, by a grouped prefix join.

Documents with equal n-gram sets, and so with equal prefixes and sizes, form one group. A
group is represented by its rarest n-grams: two sets can only reach the threshold if these
prefixes meet. Group pairs are filtered by size, position and bitmap, then their members'
whole sets are compared, and the links are closed to components.

Large families of near copies would give a quadratic number of pairs. So each n-gram first
proposes only links to its most central group; pairs are then listed only where they could
still join two components. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.text import encode, mix, shingle_set, shingles, word_hashes
from kestrel.session import materialize
from kestrel.sources.tables import read_table

SLOTS = 1 << 22  # counters of the word sketch, whatever the size of the corpus
SKETCH_PARTS = 16
BITMAP = 256
BROADCAST_IDS = 1_000_000  # 8 MB of ids
MAPS = [f"m{i}" for i in range(BITMAP // 64)]


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """Parity of the set's members per position: sets that differ in d members differ in at
    most d bits."""
    odd = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % BITMAP, minlength=BITMAP) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def summarise(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (doc_id, n, two set hashes, bitmap) and, per task, the parts of a
    sketch that counts words by slots of their hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, dtype=np.int32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(encode(text).lower())
                np.add.at(counts, (words % np.uint64(SLOTS)).astype(np.int64), 1)
                found = np.unique(shingles(words, size))
                total = found.sum(dtype=np.uint64).view(np.int64) if len(found) else 0
                other = mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64) if len(found) else 0
                rows.append((doc_id, len(found), int(total), int(other), *map(int, _bitmap(found)), -1, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "k1", "k2", *MAPS, "part", "counts"]).astype({"doc_id": batch["doc_id"].dtype})
        pack = zstandard.ZstdCompressor(level=1)
        packed = [pack.compress(p.tobytes()) for p in np.split(counts, SKETCH_PARTS)]
        yield pd.DataFrame({"doc_id": None, "n": 0, "k1": 0, "k2": 0, **dict.fromkeys(MAPS, 0), "part": range(SKETCH_PARTS), "counts": packed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    maps = ", ".join(f"{m} long" for m in MAPS)
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n long, k1 long, k2 long, {maps}, part int, counts binary")


def merge_sketch(rows: DataFrame) -> np.ndarray:
    """How frequent the words of each slot are, in 8 levels per doubling: one byte per slot,
    so that Spark's driver and every task hold 4 MB. Tasks add up their parts as they stream in."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, sums = zstandard.ZstdDecompressor(), {}
        for batch in batches:
            for part, data in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(unpack.decompress(data), dtype=np.int32).astype(np.int64)
        levels = [np.minimum(8 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pd.DataFrame({"part": list(sums), "counts": levels})

    merged = rows.where("part >= 0").select("part", "counts").repartition(SKETCH_PARTS, "part").mapInPandas(add, "part int, counts binary")
    levels = np.zeros((SKETCH_PARTS, SLOTS // SKETCH_PARTS), dtype=np.uint8)
    for row in merged.collect():
        levels[row.part] = np.frombuffer(row.counts, dtype=np.uint8)
    return levels.ravel()


def prefixes(docs: DataFrame, size: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """(doc_id, token, at, n): each set's rarest n-grams in the common order. Of two sets that
    reach the threshold, some n-gram stands in both prefixes."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(encode(text).lower())
                found, first = np.unique(shingles(words, size), return_index=True)
                # An n-gram is at most as frequent as its rarest word.
                often = shared.value[(words % np.uint64(SLOTS)).astype(np.int64)]
                often = np.min([often[k : k + max(len(words) - size + 1, 1)] for k in range(min(size, len(words)))], axis=0)[first] if len(found) else first
                take = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                found = found[np.lexsort((found, often))][:take]
                parts.append((doc_id, found.view(np.int64)))
            lengths = [len(p) for _, p in parts]
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), lengths),
                    "token": np.concatenate([p for _, p in parts]) if parts else [],
                    "at": np.concatenate([np.arange(k) for k in lengths]) if parts else [],
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, token long, at int")


def _may_link(x: str, y: str, percent: int) -> Column:
    """Necessary conditions for two sets whose prefixes meet first at the given places: the
    members left behind that place, and the differing bits, allow the overlap."""
    nx, ny, ax, ay = (F.col(f"{side}.{c}") for c in ("n", "at") for side in (x, y))
    overlap = F.least(nx - ax, ny - ay)
    bits = sum((F.bit_count(F.col(f"{x}.{m}").bitwiseXOR(F.col(f"{y}.{m}"))) for m in MAPS), F.lit(0))
    # overlap * (100 + p) >= p * (nx + ny), and the sets differ in nx + ny - 2 * overlap members
    return (overlap * (100 + percent) >= percent * (nx + ny)) & (bits * (100 + percent) <= (100 - percent) * (nx + ny))


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(doc_id, members) of the wanted documents. Their ids are broadcast up to a checked
    number, so that the texts needn't be shuffled; beyond it, both sides are."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(encode(t).lower(), size).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "members": found})

    few = wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc_id {kind}, members array<long>").dropDuplicates(["doc_id"])


def _verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets reach the threshold."""
    pairs = pairs.transform(materialize, "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().transform(materialize, "wanted")
    sets = _whole_sets(docs, wanted, size).transform(materialize, "members")
    left = sets.select(F.col("doc_id").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("members").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    reached = common * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))
    return pairs.join(left, "a").join(right, "b").where(reached).select("a", "b").transform(materialize, "links")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word n-grams.

    ``docs`` has doc_id and text; a link takes 100 * intersection >= percent * union, on
    lower-cased (A-Z) runs of ``size`` words. Texts with fewer words count as one run; texts
    without words, and null ones, link with nothing. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links, for each input row. Repeated rows
    are links like others. Rows without doc_id are returned with no component."""
    summary = summarise(docs, size).transform(materialize, "sets")
    members = summary.where("part = -1").select("doc_id", "n", "k1", "k2", *MAPS)
    groups = members.where("n > 0 and doc_id is not null").groupBy("n", "k1", "k2", *MAPS).agg(F.min("doc_id").alias("doc_id"))
    groups = groups.transform(materialize, "groups")
    tokens = prefixes(docs, size, percent, merge_sketch(summary)).where("doc_id is not null").transform(materialize, "prefixes")

    def met(rows: DataFrame) -> DataFrame:
        """Rows whose token occurs in more than one row."""
        twice = rows.groupBy("token").agg(F.count("*").alias("rows")).where("rows > 1").select("token")
        return rows.join(twice, "token")

    rows = met(met(tokens).join(groups.select("doc_id", "n", *MAPS), "doc_id")).transform(materialize, "rows")
    one = F.struct("at", "n", "doc_id", *MAPS)
    centres = rows.groupBy("token").agg(F.min(one).alias("c"))
    starred = rows.select("token", one.alias("r")).join(centres, "token").where(F.col("r.doc_id") != F.col("c.doc_id"))
    ends = (F.least("r.doc_id", "c.doc_id").alias("a"), F.greatest("r.doc_id", "c.doc_id").alias("b"))
    proposed = starred.where(_may_link("r", "c", percent)).select(*ends).distinct()

    links = _verify(proposed, docs, size, percent)
    parts = connected_components(links)

    # What the centres left open: rows outside their centre's component against all others.
    placed = rows.join(parts, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = placed.select("token", F.struct("at", "n", "doc_id", *MAPS, "component").alias("r")).transform(materialize, "placed")
    centre = placed.groupBy("token").agg(F.min("r").alias("c"))
    apart = placed.join(centre, "token").where("r.component != c.component").select("token", F.col("r").alias("o"))
    rest = (
        apart.join(placed, "token")
        .where((F.col("o.component") != F.col("r.component")) & _may_link("o", "r", percent))
        .select(F.least("o.doc_id", "r.doc_id").alias("a"), F.greatest("o.doc_id", "r.doc_id").alias("b"))
        .distinct()
    )
    links = links.union(_verify(rest, docs, size, percent))
    parts = connected_components(links)
    reps = groups.select("n", "k1", "k2", *MAPS, F.col("doc_id").alias("rep")).join(parts, F.col("rep") == F.col("node"), "left")
    reps = reps.select("n", "k1", "k2", F.coalesce("component", "rep").alias("component"))
    return members.join(reps, ["n", "k1", "k2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 90% of their runs of three words."""
    return similar_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)
