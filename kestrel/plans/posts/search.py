"""TF-IDF search of benchmark passages against posts, with the vectoriser refitted on each
query plus the corpus, and a comparison with embedding search.

Refitting per query never rescans the corpus per query. Corpus term counts and term
statistics are computed once. A query changes the fit only through its own terms (their
totals, document frequencies and idf) and through the vocabulary terms its terms push out,
so each document's squared norm is a corpus-wide base value plus a correction from the few
terms that change; each query's vocabulary is decided in a grouped function against a
bounded candidate list (the top 10,000 corpus terms plus as many as the longest query has
terms). Similarities are non-zero only for documents sharing a vocabulary term with the
query. Each task indexes its posts by term, with an upper bound per term that rules out posts
which can't reach a query's top five, and passes on its five best per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import unigrams_and_bigrams
from kestrel.operators.inverted_index import InvertedIndex
from kestrel.operators.similarity import DIGITS
from kestrel.plans.posts import raw_posts
from kestrel.session import materialize
from kestrel.sources.tables import read_table

MAX_FEATURES = 10_000
TOP_K = 5
QUERY_TERMS = 1_000_000  # terms of queries, with repeats, that one pass over the posts searches for
WORD = r"[\p{L}\p{Nd}_]{2,}"


def raw_term_counts(docs: DataFrame, id_col: str) -> DataFrame:
    """(id, term, tf) of lower-cased raw text: word tokens of two or more letters, digits or
    underscores, and adjacent-token pairs."""
    with_tokens = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(F.lower(F.col("text")), F.lit(f"({WORD})"), 1).alias("_toks"))
    terms = with_tokens.select("id", F.explode(unigrams_and_bigrams(F.col("_toks"))).alias("term"))
    return terms.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def _query_vocabulary(cands_b, n_docs: int, max_features: int):
    """Grouped function: one query's terms in, its correction rows out."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        terms, totals, dfs = cands_b.value
        item = int(pdf["item_id"].iloc[0])
        q = pdf.dropna(subset=["term"])
        q_terms = set(q["term"])
        base_rank = {t: i for i, t in enumerate(terms)}
        v0 = set(terms[:max_features])
        cand_terms = [t for t in terms if t not in q_terms]
        cand_totals = [totals[base_rank[t]] for t in cand_terms]
        q_tot = (q["total"].fillna(0) + q["tf"]).tolist()
        all_terms = cand_terms + q["term"].tolist()
        all_tot = np.array(cand_totals + q_tot, dtype=float)
        order = sorted(range(len(all_terms)), key=lambda i: (-all_tot[i], all_terms[i]))[:max_features]
        vq = {all_terms[i] for i in order}
        rows = []
        d = n_docs + 1
        for t, tf, df_c in zip(q["term"], q["tf"], q["df"].fillna(0)):
            idf_q = math.log((1 + d) / (1 + df_c + 1)) + 1
            fq = idf_q if t in vq else 0.0
            f0 = (math.log((1 + d) / (1 + df_c)) + 1) if t in v0 else 0.0
            rows.append((item, t, f0, fq, tf * fq))
        for t in v0 - vq - q_terms:
            df_c = dfs[base_rank[t]]
            rows.append((item, t, math.log((1 + d) / (1 + df_c)) + 1, 0.0, 0.0))
        return pd.DataFrame(rows, columns=["item_id", "term", "f0", "fq", "wq"])

    return run


def _search_posts(queries: dict[int, pd.DataFrame], n_terms: int, k: int):
    """Batches of posts (doc, indices, values, length) to the task's best k per query.

    The index holds each post's weights divided by its corpus-wide length. Refitting on a query
    changes that length by few terms; ``shrink`` is the most that it can shorten a post without
    dropped terms, so no post outside the index's answer can reach the k-th best. Posts
    with terms that the query pushes out of the vocabulary are always scored."""

    def prepared(rows: pd.DataFrame) -> tuple:
        terms, fq, f0 = rows["idx"].to_numpy(), rows["fq"].to_numpy(), rows["f0"].to_numpy()
        weights = rows["wq"].to_numpy()
        length = math.sqrt((weights * weights).sum())
        kept = (fq > 0) & (f0 > 0)
        shrink = min(1.0, (fq[kept] / f0[kept]).min(initial=1.0))
        return terms, fq * weights / (length or 1.0), fq * fq - f0 * f0, shrink, terms[(f0 > 0) & (fq == 0)]

    ready = {item: prepared(rows) for item, rows in queries.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list] = {item: [] for item in ready}
        for batch in batches:
            ids, lengths = batch["doc"].to_numpy(), batch["length"].to_numpy()
            scaled = [np.asarray(v) / (n or 1.0) for v, n in zip(batch["values"], lengths)]
            index = InvertedIndex(batch["indices"].tolist(), scaled, n_terms)
            bare = np.flatnonzero(lengths == 0)
            for item, (terms, weights, change, shrink, dropped) in ready.items():
                least = -best[item][-1][0] * shrink if len(best[item]) == k else 0.0
                rows = np.union1d(index.reaching(terms, weights, least), np.union1d(bare, index.holding(dropped)))
                dots = index.products(rows, terms, weights)
                squares = (lengths[rows] > 0) + index.products(rows, terms, change, power=2)
                scores = np.round(dots / np.sqrt(np.where(dots > 0, squares, 1.0)), DIGITS)
                near = scores > 0
                best[item] = sorted([*best[item], *zip((-scores[near]).tolist(), ids[rows[near]].tolist())])[:k]
        found = [(item, doc, -score) for item, rows in best.items() for score, doc in rows]
        yield pd.DataFrame(found, columns=["item_id", "post_id", "similarity"])

    return run


def tfidf_search(corpus: DataFrame, queries: DataFrame, k: int = TOP_K, max_features: int = MAX_FEATURES) -> DataFrame:
    """(item_id, rank, post_id, similarity) for the top ``k`` posts of every query. Queries
    are searched in passes of bounded size."""
    spark = corpus.sparkSession
    cc = raw_term_counts(corpus, "post_id").withColumnRenamed("id", "doc").transform(materialize, "counts")
    n_docs = corpus.count()
    stats = cc.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df")).transform(materialize, "terms")
    qc = raw_term_counts(queries, "item_id").withColumnRenamed("id", "item_id")
    sizes = qc.groupBy("item_id").count().agg(F.max("count"), F.sum("count")).first()
    cands = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features + int(sizes[0] or 0)).collect()
    cands_b = spark.sparkContext.broadcast(([r["term"] for r in cands], [r["total"] for r in cands], [r["df"] for r in cands]))
    q_rows = queries.select("item_id").join(qc.join(stats, "term", "left"), "item_id", "left")
    corr = q_rows.groupBy("item_id").applyInPandas(
        _query_vocabulary(cands_b, n_docs, max_features), "item_id long, term string, f0 double, fq double, wq double"
    ).transform(materialize, "fits")
    base = pd.DataFrame({"term": [r["term"] for r in cands[:max_features]], "df": [r["df"] for r in cands[:max_features]]})
    base["idf"] = np.log((2.0 + n_docs) / (1.0 + base["df"])) + 1.0

    found = spark.createDataFrame([], "item_id long, post_id long, similarity double")
    passes = -(-int(sizes[1] or 0) // QUERY_TERMS)
    for number in range(passes):
        fits = corr.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        known = pd.DataFrame({"term": np.union1d(base["term"], fits["term"])}).merge(base[["term", "idf"]], "left").fillna({"idf": 0.0})
        known["idx"] = np.arange(len(known), dtype=np.int32)
        fits = fits.merge(known[["term", "idx"]])
        placed = cc.join(spark.createDataFrame(known), "term").groupBy("doc").agg(
            F.array_sort(F.collect_list(F.struct("idx", "tf"))).alias("p"), F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), 2))).alias("length")
        )
        posts = placed.select("doc", F.col("p.idx").alias("indices"), F.col("p.tf").cast("array<double>").alias("values"), "length")
        asked = {int(item): rows for item, rows in fits.groupby("item_id")}
        found = found.unionByName(posts.mapInPandas(_search_posts(asked, len(known), k), found.schema))

    found = found.transform(materialize, "found")
    smallest = [r["post_id"] for r in corpus.select("post_id").orderBy("post_id").limit(2 * k).collect()]
    zeros = queries.select("item_id", F.explode(F.array(*[F.lit(int(p)) for p in smallest])).alias("post_id")).withColumn("similarity", F.lit(0.0))
    zeros = zeros.join(found.select("item_id", "post_id"), ["item_id", "post_id"], "left_anti")
    w = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("post_id").asc())
    ranked = found.unionByName(zeros).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("item_id", F.col("rank").cast("int"), "post_id", "similarity")


def search_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    corpus = raw_posts(spark, data_dir).where(F.col("text").isNotNull()).select("post_id", "text").dropDuplicates(["post_id"])
    queries = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return corpus, queries


def post_tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar posts per benchmark passage by per-query refitted TF-IDF."""
    corpus, queries = search_inputs(spark, data_dir)
    return tfidf_search(corpus, queries)
