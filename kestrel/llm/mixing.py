"""Mixing sources to target word counts by entropy balancing.

Each document gets an expected number of copies between 0 and a cap. Among all choices that
meet a source's word target, the one closest in relative entropy to the documents' base
rates is an exponential tilt: base rate times exp(multiplier x words), up to the cap. There is one
multiplier per source. Newton's method finds them on the convex dual; each of its steps is one
Spark aggregation over all sources at once. Rates are then rounded into whole copies so that
rounding errors cancel along the sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import materialize
from kestrel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
WIDEST = 40.0  # multiplier at which even a text of one word reaches the cap, or none is taken
NEWTON_STEPS = 60
CLOSE = 1e-6  # share of its target that a source may miss before rounding
CELL_ROWS = 1000  # documents of equal source, size and base rate that one window holds


def tilted_rate(base: Column, size: Column, multiplier: Column, cap: float = MAX_COPIES) -> Column:
    """Expected copies of a document of ``size`` words."""
    return F.exp(F.least(F.ln(base) + multiplier * size, F.ln(F.lit(float(cap)))))


def solve_multipliers(cells: DataFrame, targets: DataFrame, cap: float = MAX_COPIES) -> DataFrame:
    """(source, multiplier) at which the rates of ``cells`` (source, size, base, n) take each
    source's ``target`` of words.

    Newton steps on the logarithm of the words taken, which is nearly straight in the
    multiplier, inside a bracket that every step narrows; a step that leaves it is halved."""
    state = targets.select(
        F.col("source").alias("of"), "target", F.lit(0.0).alias("at"), F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"), F.lit(False).alias("met")
    ).transform(materialize, "multipliers")
    rate = tilted_rate(F.col("base"), F.col("size"), F.col("at"), cap)
    words = F.col("n") * F.col("size") * rate
    for _ in range(NEWTON_STEPS):
        sums = cells.join(state, F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(
            F.sum(words).alias("taken"), F.sum(F.when(rate < cap * (1 - 1e-12), words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        gap = F.col("taken") - F.col("target")
        low, high = F.when(gap > 0, F.col("low")).otherwise(F.col("at")), F.when(gap > 0, F.col("at")).otherwise(F.col("high"))
        step = F.col("at") - F.try_divide(F.ln(F.try_divide("taken", "target")) * F.col("taken"), F.col("slope"))
        met = F.abs(gap) <= CLOSE * F.greatest("target", F.lit(1.0))
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = state.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(
            "of", "target", F.when(met, F.col("at")).otherwise(moved).alias("at"), low.alias("low"), high.alias("high"), met.alias("met")
        ).transform(materialize, "multipliers")
        if state.where("NOT met").isEmpty():
            break
    return state.select(F.col("of").alias("source"), F.col("at").alias("multiplier"))


def round_cells(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, target: float) -> np.ndarray:
    """Whole copies per cell of equal documents: differences of the rounded running total, so
    the error never exceeds one document per prefix. Of 256 phases the one nearest to the
    target is taken."""
    running = np.concatenate([[0.0], np.cumsum(counts * rates)])
    phases = (np.arange(256) + 0.5) / 256
    best, least = None, np.inf
    for phase in phases:
        copies = np.minimum(np.diff(np.floor(running + phase + 1e-9)), counts * MAX_COPIES)
        if (gap := abs(float(copies @ sizes) - target)) < least:
            best, least = copies, gap
    return best.astype(np.int64)


def word_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): all words shared by repeating weights over the sources
    in code-point order, null last. A target stops at ``cap`` times its source's words, and
    what is over goes to the others by weight. The windows see one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    position = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (position + 1).cast("int")))
    # The sources that fill up first come first; each sees what those before it leave over.
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / open_weight)
    full = cap * F.col("source_size") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", F.when(full, F.col("source_size") * F.lit(float(cap))).otherwise(level * F.col("weight")).alias("target")
    )


def _round_source(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["size", "base"], kind="stable")
    sizes, counts, rates = (cells[c].to_numpy(dtype=float) for c in ("size", "n", "rate"))
    copies = round_cells(sizes, counts, rates, float(cells["target"].iloc[0]))
    return cells.assign(copies=copies)[["source", "size", "base", "n", "rate", "copies"]]


def mix_documents(docs: DataFrame, targets: DataFrame, base: Column | None = None) -> DataFrame:
    """Copies of each document so that every source takes its target of words.

    ``docs`` has doc_id, source and size (words); ``targets`` has source, source_size and
    target; ``base`` optionally gives a document's base rate, where a good text may count more
    (default 1; kept in two decimals between 0.01 and 2.99). Adds source_size, target, rate
    (before rounding) and copies, 0 to 3. Which documents of equal size get the extra copy
    depends on a hash of doc_id, so reruns agree. Null is a source of its own; repeated rows
    count as documents; an empty table gives an empty one."""
    rate = F.greatest(F.lit(0.01), F.least(F.lit(2.99), F.round(F.coalesce(base, F.lit(1.0)), 2))) if base is not None else F.lit(1.0)
    rows = docs.select("doc_id", "source", "size", rate.alias("base"))
    cells = rows.groupBy("source", "size", "base").agg(F.count("*").alias("n")).transform(materialize, "sizes")
    t = targets.withColumnRenamed("source", "of").transform(materialize, "targets")
    multipliers = solve_multipliers(cells, t.withColumnRenamed("of", "source"))
    solved = (
        cells.join(t.join(multipliers, F.col("of").eqNullSafe(F.col("source"))).drop("source"), F.col("source").eqNullSafe(F.col("of")))
        # Rounded, as sums of floating-point numbers differ in the last digits between runs.
        .select("source", "size", "base", "n", "target", F.round(tilted_rate(F.col("base"), F.col("size"), F.col("multiplier")), 9).alias("rate"))
        .groupBy("source")
        .applyInPandas(_round_source, "source string, size long, base double, n long, rate double, copies long")
        .transform(materialize, "cells")
        .select(*[F.col(c).alias(f"cell_{c}") for c in ("source", "size", "base", "n", "rate", "copies")])
    )
    draw = F.xxhash64(F.col("doc_id").cast("string"))
    placed = rows.join(
        solved,
        F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("size") == F.col("cell_size")) & (F.col("base") == F.col("cell_base")),
    ).withColumn("part", F.pmod(draw, F.ceil(F.col("cell_n") / CELL_ROWS)))
    # A part goes on counting where the one before it ended, so that a cell gets its exact copies.
    parts = placed.where(F.col("cell_n") > CELL_ROWS).groupBy("source", "size", "base", "part").agg(F.count("*").alias("part_n"))
    earlier = Window.partitionBy("source", "size", "base").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(*[F.col(c).alias(f"part_{c}") for c in ("source", "size", "base", "part")], F.sum("part_n").over(earlier).alias("before"))
    same = [F.col(c).eqNullSafe(F.col(f"part_{c}")) for c in ("source", "size", "base", "part")]
    placed = placed.join(begins, same, "left")
    within = F.row_number().over(Window.partitionBy("source", "size", "base", "part").orderBy(draw, "doc_id"))
    place = F.coalesce("before", F.lit(0)) + within
    share = F.col("cell_copies") / F.col("cell_n")
    copies = F.floor(place * share + 1e-9) - F.floor((place - 1) * share + 1e-9)
    return placed.withColumn("copies", copies.cast("long")).join(t, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.col("cell_rate").alias("rate"), "copies"
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words, 0 for a null text. Written once, because
    the mix reads it several times and the texts are large."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).transform(materialize, "sizes")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document.

    Returns doc_id, size, source_size, target, taken (size times copies), rate and copies."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    mixed = mix_documents(sizes, word_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")
