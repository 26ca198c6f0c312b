import math
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm.ranked_search import PostingBlock, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in counted:
            length = 10 + 90 * counts.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in set(terms(text))
                if t in counts
            )
            if score:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item_id, r, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def made_up_docs():
    # Made up for the test: skewed words, many equal texts, and texts with nothing to find.
    rng = np.random.default_rng(5)
    words = [f"w{n}" for n in range(60)] + ["Éa", "éa", "日本", "x-y", "İ"]
    odds = 1 / np.arange(1, len(words) + 1)
    docs = [(n, " ".join(rng.choice(words, size=rng.integers(1, 40), p=odds / odds.sum()))) for n in range(300)]
    docs += [(n, "w1 W2, w3\tw40 w41") for n in range(1000, 1040)]
    docs += [(2000, None), (2001, ""), (2002, " ,.- "), (None, "w1 W2, w3\tw40 w41"), (2003, "w50 " * 30_000)]
    return docs


def test_ranked_documents_equal_brute_force(spark, made_up_docs):
    items = [(1, "W40, w41? w2"), (2, "w1 w1 w2 éa 日本 x"), (3, None), (4, "absent words"), (5, "w50 w3"), (6, "")]
    docs = spark.createDataFrame(made_up_docs, "doc_id long, text string").selectExpr("*", "'x' AS terms", "1 AS score")
    found = ranked_documents(docs.repartition(4), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == brute_force(made_up_docs, items, 7)


def test_all_documents_in_a_tie_return_the_smallest_ids(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id < 3000, 'same words', 'other') AS text")
    found = ranked_documents(docs, spark.createDataFrame([(1, "words")], "item_id long, text string"), 3)
    assert [(r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [(1, 0), (2, 1), (3, 2)]


def test_ranked_documents_of_empty_tables(spark, made_up_docs):
    docs = spark.createDataFrame(made_up_docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0


def test_range_maximum_finds_the_first_highest_impact():
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 9, 100)
    block = PostingBlock(np.zeros(100, dtype=int), np.arange(100), impacts, 1, 100)
    start = rng.integers(0, 99, 200)
    end = np.array([rng.integers(s + 1, 101) for s in start])
    assert block.highest(start, end).tolist() == [s + impacts[s:e].argmax() for s, e in zip(start, end)]
