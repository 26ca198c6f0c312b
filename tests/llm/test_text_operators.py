"""Laws and brute-force comparisons of the corpus operators on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from kestrel.llm import (
    chat_format,
    compression_quality,
    gated_network,
    hamming_search,
    insult_kernel,
    jaccard_join,
    line_chunks,
    mixing,
    quality_rules,
    recurrent_lm,
    sentence_pieces,
)

COLUMNS = "doc_id long, text string, lang string, source string"


def test_chat_round_trip_and_order(spark):
    # Made-up turns that hold control strings.
    hostile = "\\### assistant: </turn>\n\\h:#<"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", hostile), (2, 0, "assistant", None), (3, 1, "user", "a"), (3, 1, "user", "a"), (4, None, None, hostile)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    told = "".join(f"{role}\n{text}\n" for role, text in (("user", "hi"), ("assistant", hostile)))
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(hostile), hashlib.sha256(hostile.encode()).hexdigest())
    assert {k: (r.valid, r.n_turns) for k, r in found.items()} == {1: (True, 2), 2: (False, 1), 3: (False, 2), 4: (False, 1)}
    assert found[4].turns_sha256 == hashlib.sha256(f"\n{hostile}\n".encode()).hexdigest()
    assert chat_format.chat_digests(turns.where("conv_id > 9")).count() == 0


def test_line_dedup_keeps_first_occurrence(spark, words):
    passage = words(1, 96)
    rows = [(k, words(100 + k, 60) + "\n" + passage + "\n" + words(200 + k, 60), "en", "a") for k in range(4)]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found[0].text == rows[0][1]
    for k in (1, 2, 3):
        left = found[k].text.split("\n")
        assert left == [line for line in rows[k][1].split("\n") if line not in passage]


def test_line_dedup_compares_bytes(words):
    text = words(3, 40)
    lines = text.encode().split(b"\n")
    start, end = max(zip(*line_chunks.runs_of(lines)), key=lambda run: run[1])
    assert line_chunks.remove_passages(text, [{"start": start, "since": start, "bytes": b"other"}]) == (text, 0)
    assert line_chunks.remove_passages(text, [{"start": start, "since": start, "bytes": b"\n".join(lines[start:end])}]) == ("", 4)


def test_line_dedup_finds_every_passage_among_short_lines(spark, words):
    rows, left = [], {}
    for k in range(60):
        passage = words(1000 + k, 24 + 12 * (k % 10) + 12).split("\n")
        for copy in range(2):
            around = [words(5000 + 4 * k + 2 * copy + side, 36).split("\n") for side in range(2)]
            rows.append((2 * k + copy, "\n".join([*around[0], *passage, *around[1]]), "en", "a"))
            left[2 * k + copy] = "\n".join([*around[0], *(passage if copy == 0 else []), *around[1]])
    found = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: r.text for r in found} == left


def test_line_dedup_keeps_one_whole_passage_of_a_refrain(spark, words):
    line = words(9, 12)
    rows = [(n, "\n".join([f"{n} " + line] * n), "en", "a") for n in (2, 3, 4, 5, 9)]
    found = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: r.text.count("\n") + 1 for r in found} == {2: 2, 3: 3, 4: 4, 5: 5, 9: 3}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_components_equal_brute_force(spark, words, size, percent):
    draw = np.random.default_rng(size)
    texts = {}
    for family in range(4):
        base = words(family, 70).split()
        for copy in range(12):
            changed = list(base)
            for at in draw.choice(len(base), copy % 5, replace=False):
                changed[at] = f"new{family}{copy}{at}"
            texts[family * 12 + copy] = " ".join(changed)
    texts |= {100: "Short", 101: "short", 102: "", 103: None}
    docs = spark.createDataFrame([(k, t, "en", "a") for k, t in texts.items()], COLUMNS)
    found = {r.doc_id: r for r in jaccard_join.similar_groups(docs, size, percent).collect()}

    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w)} - {()} if len(w) < size else {tuple(w[k : k + size]) for k in range(len(w) - size + 1)}

    sets, parent = {k: runs(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:  # smallest labels spread over the links
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), parent[k]) for k in texts}


def test_mix_meets_targets(spark):
    rows = [(k, source, 5 + (k * 37) % 400) for k, source in enumerate(["a"] * 300 + ["b"] * 20 + ["c"] * 200 + [None] * 100)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = {r.source: r for r in mixing.word_targets(sizes).collect()}
    total = sum(r[2] for r in rows)
    assert sum(t.target for t in targets.values()) == pytest.approx(total)
    assert targets["b"].target == 3 * targets["b"].source_size
    assert targets["c"].target == pytest.approx(3 * targets["a"].target) and targets[None].target == pytest.approx(targets["a"].target)
    mixed = mixing.mix_documents(sizes, mixing.word_targets(sizes)).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source, goal in targets.items():
        assert sum(r.size * r.copies for r in mixed if r.source == source) == pytest.approx(goal.target, rel=0.01)
    assert sorted(mixed) == sorted(mixing.mix_documents(sizes.repartition(3), mixing.word_targets(sizes)).collect())


def test_mix_is_exact_for_many_documents_of_one_size(spark):
    sizes = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").alias("source"), F.lit(10).cast("long").alias("size"))
    mixed = mixing.mix_documents(sizes, mixing.word_targets(sizes))
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 10


@pytest.mark.parametrize("share", [0.001, 0.3, 1.0, 1.7, 2.9, 3.0])
def test_rates_equal_a_brute_force_solution(spark, share):
    rng = np.random.default_rng(1)
    size, base = rng.integers(1, 3000, 60), np.round(rng.uniform(0.2, 2.5, 60), 2)
    target = share * float(size.sum())
    rows = [(k, None, int(w), float(b)) for k, (w, b) in enumerate(zip(size, base))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, good double")
    targets = spark.createDataFrame([(None, int(size.sum()), target)], "source string, source_size long, target double")
    found = {r.doc_id: r.rate for r in mixing.mix_documents(docs, targets, F.col("good")).collect()}

    def rates(multiplier):
        return np.exp(np.minimum(np.log(base) + multiplier * size, np.log(3)))

    low, high = -40.0, 40.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if size @ rates(middle) > target else (middle, high)
    assert np.allclose([found[k] for k in range(60)], rates(low), atol=1e-3)
    if 0.01 < share < 2.9:
        assert len(set(np.round([found[k] / base[k] for k in range(60)], 6))) > 10  # rates depend on the words


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentence_pieces.model_path()


def test_pieces_equal_the_library(spark, words, odd_docs, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = {r.doc_id: r for r in sentence_pieces.encode_texts(odd_docs, model_file).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(rows[k].ids == library.encode(t) and rows[k].restored for k, t in texts.items())
    pieces = sentence_pieces.Pieces(model_file)
    tricky = ["  a  b", "aaaaaaaaa aaaa", "<s> <0x0A>", "def f(x):\n\n        return x\n", "日本語 é\t\r"]
    assert [i.tolist() for i in sentence_pieces.Encoder(pieces).encode(tricky)] == library.encode(tricky)


def test_quality_counts_and_outliers(spark, words):
    junk = " ".join(f"{w}&&&" for w in words(999, 200).split())
    rows = [(k, words(k, 60 + k), "en", "a") for k in range(150)] + [(900, junk, "en", "a"), (901, "one two " * 100, "en", "a")]
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert all(found[k].kept for k in range(150)) and not found[900].base_failed and not found[900].kept
    assert found[901].base_failed and found[901].n_repeat_words == 200
    assert quality_rules.text_counts("a b c\n# d é\na b c\n \na b c")[:5] == (12, 12, 1, 2, 9)


def test_nearest_vectors_recall(spark):
    vectors = np.random.default_rng(0).standard_normal((600, 24))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hamming_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    asked = {r.query_id for r in found}
    assert asked == {*range(0, 600, 20), 1060}
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 30 * 20
    few = hamming_search.nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]


def test_probing_finds_every_code_in_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (500, hamming_search.PARTS), dtype=np.uint8)
    index = hamming_search.CodeIndex(codes)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in (10, 50, 60):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(distances <= radius).tolist()


def test_gradients_match_differences():
    draw = np.random.default_rng(2)
    counts = draw.integers(1, 50, gated_network.CLASS_WORDS + 4).astype(float)
    w = {k: v.astype(np.float64) for k, v in gated_network.initial_weights(counts, gated_network.CLASS_WORDS).items()}
    inputs, targets = draw.integers(0, len(counts), (2, 6, 3))
    going = np.ones((6, 3))
    going[3, 1] = 0  # a text begins
    start = np.zeros((gated_network.HIDDEN, 3))
    grads, _ = gated_network._window_gradients(w, inputs, targets, going, start)

    def loss() -> float:
        state, states = start, []
        for t in range(6):
            state = gated_network._step((w["embed"][inputs[t]] @ w["enter"] + w["gate"]).T, state * going[t], w["recur"])[0]
            states.append(state)
        return -gated_network.output(w, np.concatenate(states, axis=1), targets.ravel())[0].mean()

    for name, values in w.items():
        flat = values.reshape(-1)
        at = int(np.abs(grads[name]).argmax())
        kept = flat[at]
        flat[at] = kept + 1e-5
        above = loss()
        flat[at] = kept - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(grads[name].reshape(-1)[at], rel=1e-4)
        flat[at] = kept


def test_scores_do_not_depend_on_lanes():
    counts = np.ones(gated_network.CLASS_WORDS + 4)
    w = gated_network.initial_weights(counts, gated_network.CLASS_WORDS)
    texts = [np.random.default_rng(k).integers(0, len(counts), 5 + 40 * k) for k in range(6)]
    together = gated_network.score(w, texts, 0)
    assert np.allclose(together, [gated_network.score(w, [t], 0)[0] for t in texts], rtol=1e-5)


@pytest.mark.parametrize("lengths", [[1], [5, 1, 1], [1000, 2, 4500]])
def test_language_model_trains_on_whole_texts(monkeypatch, lengths):
    texts = [np.arange(1, n + 1, dtype=np.int16) for n in lengths]
    inputs, targets, going = recurrent_lm.training_stream(texts, [np.array([0])] * len(texts))
    assert targets.tolist() == [k for t in texts for k in (0, *t[1:])]
    assert inputs.tolist() == [k for t in texts for k in (recurrent_lm.END, *t[:-1])]
    assert np.flatnonzero(going == 0).tolist() == [sum(lengths[:k]) for k in range(len(lengths))]
    read = []

    def no_gradients(w, inputs, targets, going, state):
        read.append(inputs)
        return {}, state

    monkeypatch.setattr(gated_network, "_window_gradients", no_gradients)
    gated_network.train({}, np.arange(len(inputs)), targets, going)
    read = np.concatenate(read).T.ravel()
    assert read[: len(inputs)].tolist() == list(range(len(inputs)))
    assert len(read) < len(inputs) + gated_network.TRAINING_LANES


def test_language_model_learns_from_short_texts(spark):
    texts = spark.createDataFrame([([k, 0], []) for k in range(1, 13)], "ids array<smallint>, fresh array<int>").coalesce(1)
    start = gated_network.initial_weights(np.ones(recurrent_lm.WORDS + recurrent_lm.COUNT_CLASSES), recurrent_lm.WORDS)
    moved = (recurrent_lm.train_rounds(texts, start)["embed"] != start["embed"]).any(axis=1)
    assert moved[:13].all() and not moved[13:].any()


def test_language_model_beats_word_counts(spark, words):
    rows = [(k, words(k, 200), "en", "a") for k in range(200)]
    scored = recurrent_lm.text_log_probabilities(spark.createDataFrame(rows, COLUMNS), F.col("doc_id") % 4 > 0).collect()
    held = [r for r in scored if not r.training]
    assert len(scored) == 200 and all(r.n_tokens == 201 for r in scored)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_counts_equal_brute_force(spark, words, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "BLOCK_BYTES", 3000)  # several blocks, one within another's batch
    rows = [(k, words(k, 20 + k % 50), "en", "a") for k in range(1100)] + [(2000, None, "en", "a"), (2001, "", "en", "a"), (2002, "Only\x0bhere ONLY", "en", "a")]
    found = {r.doc_id: r for r in recurrent_lm.text_log_probabilities(spark.createDataFrame(rows, COLUMNS), F.col("doc_id") % 3 > 0).collect()}
    tokens = {k: [w.lower() for w in (text or "").encode().split()] + [None] for k, text, *_ in rows}
    counts = Counter(w for k, told in tokens.items() if k % 3 > 0 for w in told)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for k, told in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in told)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(told), sum(counts[w] > 0 for w in told), total)
        assert found[k].base_score == pytest.approx(base)


def test_classifiers_on_held_out_texts(spark, words):
    rows = []
    for k in range(600):
        text = words(k, 80)
        insult, poor = k % 3 == 0, k % 5 == 0
        text += [" gru.mfen", " grumf-a", " krawzelno", " krawzelti"][k % 4] if insult else ""
        rows.append((k, " ".join(f"{w}$$$" for w in text.split()) if poor else text, int(insult), int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    for module, label, most in ((insult_kernel, "toxic", 0.9), (compression_quality, "quality", 0.95)):
        model = module.fit(table.where("doc_id < 400").withColumnRenamed(label, "label"))
        scores = {r.doc_id: r.score for r in module.score(table, model).collect()}
        truth = {r[0]: r[2 if label == "toxic" else 3] for r in rows}
        assert np.mean([(scores[k] >= 0.5) == truth[k] for k in range(400, 600)]) >= most
    scorer = insult_kernel.WordScorer(*(lambda m: (m.weights, m.bias))(insult_kernel.fit(table.withColumnRenamed("toxic", "label"))))
    plain, gapped, spelled, clean = scorer.texts(["ka krawzelno", "ka kraw_zxelno", "ka k r a w z e l n o", "ka lomiten"])
    assert min(plain, gapped, spelled) > clean


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", "text", (F.col("doc_id") % 2).alias("label"))
    models = {m: (m.fit(labels), m.fit(labels.limit(0))) for m in (insult_kernel, compression_quality)}
    jobs = [
        lambda d: quality_rules.judge_documents(d),
        lambda d: jaccard_join.similar_groups(d),
        lambda d: line_chunks.remove_repeated_passages(d),
        lambda d: mixing.mix_documents(mixing.document_sizes(d), mixing.word_targets(mixing.document_sizes(d))),
        lambda d: recurrent_lm.text_log_probabilities(d, F.lit(True)),
        *[lambda d, m=m, f=f: m.score(d, f) for m, fitted in models.items() for f in fitted],
    ]
    for job in jobs:
        assert job(odd_docs).count() == 8
        assert job(no_docs).count() == 0
