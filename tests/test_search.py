import math
from collections import Counter

import pandas as pd
import pytest
import regex

from kestrel.plans.posts import search

WORD = regex.compile(r"[\p{L}\p{Nd}_]{2,}")


def _terms(text):
    toks = WORD.findall(text.lower())
    return Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])


def _brute_search(corpus: pd.DataFrame, query: str, k=5, max_features=10000):
    docs = [_terms(t) for t in corpus["text"]]
    q = _terms(query)
    total, df = Counter(), Counter()
    for c in docs + [q]:
        total.update(c)
        df.update(c.keys())
    vocab = set(sorted(total, key=lambda t: (-total[t], t))[:max_features])
    d = len(docs) + 1
    idf = {t: math.log((1 + d) / (1 + df[t])) + 1 for t in vocab}

    def vec(c):
        w = {t: tf * idf[t] for t, tf in c.items() if t in vocab}
        n = math.sqrt(sum(v * v for v in w.values()))
        return {t: v / n for t, v in w.items()} if n else {}

    qv = vec(q)
    sims = []
    for pid, c in zip(corpus["post_id"], docs):
        dv = vec(c)
        sims.append((round(sum(w * dv.get(t, 0.0) for t, w in qv.items()), 11), pid))
    return sorted(sims, key=lambda s: (-s[0], s[1]))[:k]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tfidf_search_matches_refit_per_query(spark, data_root, folder):
    small_dir = f"{data_root}/{folder}"
    corpus = pd.read_parquet(f"{small_dir}/posts.parquet")
    corpus = corpus[corpus["text"].notna()].drop_duplicates("post_id")
    bench = pd.read_parquet(f"{small_dir}/benchmark.parquet")
    got = search.post_tfidf_search(spark, small_dir).toPandas()
    assert len(got) == 5 * len(bench)
    for item, text in zip(bench["item_id"][:12], bench["text"][:12]):
        want = _brute_search(corpus, text)
        mine = got[got.item_id == item].sort_values("rank")
        assert [p for _, p in want] == list(mine["post_id"]), item
        for (s, _), g in zip(want, mine["similarity"]):
            assert abs(s - g) < 1e-9


def test_randomized_basis_matches_exact_svd(spark):
    import numpy as np

    from kestrel.operators.linalg import randomized_right_basis

    rng = np.random.default_rng(0)
    # Made-up sparse rows with a clear low-rank structure plus noise.
    dense = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 40)) + 0.01 * rng.normal(size=(300, 40))
    dense[dense < 0.3] = 0.0
    rows = [([int(j) for j in np.nonzero(r)[0]], [float(v) for v in r[np.nonzero(r)[0]]]) for r in dense]
    df = spark.createDataFrame(rows, "indices array<int>, values array<double>")
    v = randomized_right_basis(df, 40, 4)
    _, _, vt = np.linalg.svd(dense, full_matrices=False)
    for i in range(4):
        assert abs(abs(vt[i] @ v[:, i]) - 1) < 1e-6
