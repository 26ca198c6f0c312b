"""Stages of the corpus pipeline on rows that repeat a doc_id or have none. All texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_without_an_id_are_judged_like_others(spark, words):
    texts = [words(k, 150) for k in range(40)]

    def kept(ids) -> list[str]:
        docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in zip(ids, texts)], COLUMNS)
        return sorted(r.text for r in corpus_pipeline.keep_good_texts(spark, docs, "").collect())

    assert kept(range(40)) and kept([None] * 20 + [7] * 20) == kept(range(40))


def test_one_row_stays_of_a_group_with_equal_ids(spark, words):
    ids = [5, 5, 5, None, None, 3]
    docs = spark.createDataFrame([(i, words(1, 150), "en", "a", 0) for i in ids] + [(5, words(2, 150), "en", "a", 0)], COLUMNS)
    kept = corpus_pipeline.keep_one_per_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, words(1, 150)), (5, words(2, 150))]


def test_mix_meets_targets_with_equal_ids(spark, words):
    docs = spark.createDataFrame([(k % 4 or None, words(k, 50), "en", "ab"[k % 2], 0) for k in range(80)], COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(taken["a"] - 80 / 3) <= 1 and abs(taken["b"] - 160 / 3) <= 1


def test_scraps_of_repeated_texts_go(spark, words):
    text, own = words(1, 240), words(2, 120)
    docs = [(1, text), (2, text), (3, text + "\nfour words of its own."), (4, text + "\n" + own), (5, "a short text")]
    left = corpus_pipeline.remove_passages(spark, spark.createDataFrame([(i, t, "en", "a", 0) for i, t in docs], COLUMNS), "")
    found = {r.doc_id: (r.text, r.n_chars) for r in left.collect()}
    assert found == {1: (text, len(text)), 4: (own, len(own)), 5: ("a short text", 12)}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_odd_rows_and_clashing_names(spark, odd_rows, words, name, stage):
    # Named like columns that the stages make for themselves.
    clashing = ["copies", "copy", "part", "before", "given_id", "row", "rank", "removed_lines", "source_size", "a.b"]
    rows = odd_rows + [(None, words(9, 80), None, None, None), (8, words(10, 400), "en", "a", 0)]
    docs = spark.createDataFrame([(*r, *clashing) for r in rows], f"{COLUMNS}, {', '.join(f'`{c}` string' for c in clashing)}")
    out = stage(spark, docs, "")
    assert [c for c in out.columns if c != corpus_pipeline.NUMBER] == docs.columns
    assert words(10, 400) in {r.text for r in out.collect()} and {r["copies"] for r in out.collect()} == {"copies"}
    assert stage(spark, docs.limit(0), "").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_row_of_the_whole_run_is_empty(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.count() and out.where("size(ids) = 0").count() == 0
