"""Searching an index that is too large for one task, block by block and group by group.

Every block of index rows meets the questions sent to it in one task. The rows come first and
are turned into an index once; the questions then stream past in Arrow batches. A task holds
one block and one batch, however many questions there are.

Where like rows form groups with an upper bound of what a question can find there, most
groups need not be searched: a question first goes to the group that promises most, then only to
those whose bound reaches what it has found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

GROUPS = 64  # at most
GROUP_ROWS = 2_000  # rows per group on average while there are fewer groups
BLOCK_ROWS = 20_000  # rows of a group that one task indexes
SLACK = 1e-9  # for rounding in bounds


def _in_order(build: Callable[[pd.DataFrame], object], search: Callable[[object, pd.DataFrame], pd.DataFrame]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, index = None, [], None
        for batch in batches:
            for (block, asks), rows in batch.groupby(["block", "asks"], sort=True):
                if block != current:
                    current, parts, index = block, [], None
                if not asks:
                    parts.append(rows)
                elif parts or index is not None:
                    if index is None:
                        index, parts = build(pd.concat(parts)), []
                    yield search(index, rows)

    return run


def search_blocks(rows: DataFrame, questions: DataFrame, blocks: int, build: Callable, search: Callable, schema: str) -> DataFrame:
    """``search(build(block's rows), batch of its questions)`` for every block. Both inputs
    carry the number of a block, from 0 to ``blocks`` - 1, in ``block``; columns that only one
    of them has are null in the other. Questions to a block without rows return nothing."""
    both = rows.withColumn("asks", F.lit(False)).unionByName(questions.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartitionById(blocks, "block").sortWithinPartitions("block", "asks").mapInPandas(_in_order(build, search), schema)


def worth_visiting(bounds: Column, least: Column) -> Column:
    """Numbers of the groups whose bound reaches ``least``."""
    numbered = F.transform(bounds, lambda bound, i: F.when(bound >= least - SLACK, i))
    return F.filter(numbered, lambda i: i.isNotNull())


def search_groups(rows: DataFrame, questions: DataFrame, groups: int, k: int, least: float, build: Callable, search: Callable) -> DataFrame:
    """(query_id, match_id, score) of every question's best rows, among them its k best with a
    score of ``least`` or more.

    ``rows`` have an id and a ``group`` from 0 on; ``questions`` an id, the upper ``bounds`` of
    their scores in every group, and in ``home`` the group to search first. ``search`` gets the
    questions with the score that a row must reach to matter, in ``least``."""
    sizes = np.zeros(groups, dtype=np.int64)
    for row in rows.groupBy("group").count().collect():
        sizes[row["group"]] = row["count"]
    parts = -(-sizes // BLOCK_ROWS)
    firsts = np.cumsum(parts) - parts

    def of_group(numbers: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(int(n)) for n in numbers]), F.col("group") + 1)

    indexed = rows.withColumn("block", (of_group(firsts) + F.pmod(F.xxhash64("id"), of_group(parts))).cast("int")).drop("group")

    def found(asked: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(of_group(firsts), of_group(firsts + parts - 1))).alias("block")
        sent = asked.where(of_group(parts) > 0).select("*", every).drop("group", "home", "bounds")
        return search_blocks(indexed, sent, max(1, int(parts.sum())), build, search, "query_id long, match_id long, score double")

    promising = F.element_at("bounds", F.col("home") + 1) >= least - SLACK
    first = found(questions.where(promising).select("*", F.col("home").alias("group"), F.lit(least).alias("least")))
    if groups == 1:
        return first
    first = first.transform(materialize, "found")
    ordered = F.sort_array(F.collect_list("score"), asc=False)
    known = first.groupBy(F.col("query_id").alias("id")).agg(F.get(ordered, F.lit(k - 1)).alias("kth"))
    asking = questions.join(known, "id", "left").withColumn("least", F.greatest("kth", F.lit(least))).drop("kth")
    others = asking.withColumn("group", F.explode(worth_visiting(F.col("bounds"), F.col("least")))).where("group != home")
    return first.unionByName(found(others))
