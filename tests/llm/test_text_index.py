import hashlib
import re

import numpy as np
import pandas as pd
import pytest

from kestrel.llm.text_index import chain_texts, equal_texts, grow_directory


def brute_force(docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        keep = min(named) if named else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc_id, keep, len(ids), doc_id == keep, digest) for doc_id in ids]
    return out


@pytest.fixture(scope="module")
def made_up_docs():
    # Made up for the test: a very frequent text, white space of all kinds, and empty texts.
    docs = [(n, "the same text") for n in range(500, 900)]
    docs += [(1, " the same text"), (2, "the  same\n\ttext"), (3, "the same text "), (4, "The same text"), (5, "the same text")]
    docs += [(6, None), (7, ""), (8, " "), (9, "\n\r\x0b\x0c"), (10, "ab" * 200_000), (11, "ab" * 200_000), (None, "ab" * 200_000), (None, "alone")]
    return docs + [(n, f"text {n % 40}") for n in range(2000, 2200)]


def by_text(rows):
    return sorted(rows, key=lambda r: (r[4], r[0] is None, r[0] or 0))


def test_groups_equal_brute_force(spark, made_up_docs):
    docs = spark.createDataFrame(made_up_docs, "doc_id long, text string").selectExpr("*", "1 AS part", "'x' AS hash", "2 AS copies")
    assert by_text(map(tuple, equal_texts(docs.repartition(5)).collect())) == by_text(brute_force(made_up_docs))


def test_one_of_several_rows_with_the_same_id_and_text_stays(spark):
    docs = spark.createDataFrame([(1, "a")] * 50 + [(1, "b")], "doc_id long, text string")
    assert equal_texts(docs.repartition(3)).where("kept").count() == 2


def test_an_empty_table_has_no_groups(spark):
    assert equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_directory_splits_only_overfull_buckets():
    assert grow_directory(np.array([9, 1, 1, 1, 1, 1, 1, 1]), 13).tolist() == [0, 0, 0, 0, 1, 1, 1, 1]
    assert grow_directory(np.array([5, 5, 1, 1, 1, 1, 1, 1]), 6).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert grow_directory(np.array([3]), 1).tolist() == [0]


def test_different_texts_of_one_hash_are_chained_apart():
    first = pd.DataFrame({"hash": [7, 7, 7], "part": [1, 2, 3], "text": [b"a", b"b", b"a"]})
    second = pd.DataFrame({"hash": [7, 8], "part": [4, 5], "text": [b"b", b"b"]})
    assert pd.concat(chain_texts(iter([first, second])))["link"].tolist() == [0, 1, 0, 1, 0]
