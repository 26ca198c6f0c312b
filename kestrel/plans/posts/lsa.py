"""Latent semantic embeddings of posts and a comparison of embedding and TF-IDF search.

The embedder is fitted once: a 5,000-term TF-IDF (unigrams, raw counts) and its
uncentred truncated SVD to 128 dimensions, computed by a randomized range finder with
distributed passes (only 5,000 x 138 matrices reach the driver). Documents are projected in Arrow batches with the broadcast basis.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from kestrel.operators.linalg import randomized_right_basis
from kestrel.operators.similarity import cosine_top_k
from kestrel.plans.posts import cleaned_posts, raw_posts
from kestrel.plans.posts.retrieval import apply_tfidf, sparse_vectors, term_counts, tfidf
from kestrel.plans.posts.search import search_inputs, tfidf_search
from kestrel.session import materialize

LSA_TERMS = 5000
LSA_DIM = 128


def fit_lsa(docs: DataFrame, text_col: str = "clean_text", terms: int = LSA_TERMS, dim: int = LSA_DIM) -> tuple[DataFrame, np.ndarray]:
    """Fits the TF-IDF vocabulary and the SVD basis on ``docs`` (doc_id, text)."""
    postings, vocab = tfidf(docs, text_col, max_features=terms, sublinear=False, bigrams=False)
    n_terms = vocab.count()
    basis = randomized_right_basis(sparse_vectors(postings).transform(materialize, "rows"), n_terms, dim)
    return vocab, basis


def project(vectors: DataFrame, basis: np.ndarray, out: str = "embedding") -> DataFrame:
    """``x V`` for sparse rows (indices, values), in Arrow batches."""
    spark = vectors.sparkSession
    b = spark.sparkContext.broadcast(basis)

    @F.pandas_udf(ArrayType(DoubleType()))
    def proj(indices: pd.Series, values: pd.Series) -> pd.Series:
        v = b.value
        out_rows = []
        for idx, val in zip(indices, values):
            if idx is None or len(idx) == 0:
                out_rows.append(np.zeros(v.shape[1]).tolist())
            else:
                out_rows.append((np.asarray(val, dtype=float) @ v[np.asarray(idx, dtype=np.int64)]).tolist())
        return pd.Series(out_rows)

    return vectors.withColumn(out, proj(F.col("indices"), F.col("values")))


def embed(docs: DataFrame, vocab: DataFrame, basis: np.ndarray, text_col: str = "clean_text") -> DataFrame:
    """(doc_id, embedding) of documents under a fitted vocabulary and basis; documents
    without vocabulary terms get the zero vector."""
    postings = apply_tfidf(term_counts(docs, text_col, bigrams=False), vocab, sublinear=False)
    vectors = docs.select("doc_id").distinct().join(sparse_vectors(postings).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return project(vectors, basis).select("doc_id", "embedding")


def post_lsa_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """128-dimension latent semantic embedding of every cleaned post."""
    docs = cleaned_posts(raw_posts(spark, data_dir)).dropDuplicates(["post_id"]).withColumnRenamed("post_id", "doc_id")
    vocab, basis = fit_lsa(docs)
    return embed(docs, vocab, basis).select(F.col("doc_id").alias("post_id"), "embedding")


def post_retrieval_comparison(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top-5 posts per benchmark passage by LSA embedding cosine (cut at 0) and by refitted
    TF-IDF cosine, with each method's mean similarity over all listed matches."""
    from kestrel.functions.text import clean_text

    docs = cleaned_posts(raw_posts(spark, data_dir)).dropDuplicates(["post_id"]).withColumnRenamed("post_id", "doc_id")
    vocab, basis = fit_lsa(docs)
    corpus, queries = search_inputs(spark, data_dir)
    post_vecs = embed(docs, vocab, basis).select(F.col("doc_id").alias("id"), F.col("embedding").alias("values"))
    q_docs = queries.select(F.col("item_id").alias("doc_id"), clean_text(F.col("text")).alias("clean_text"))
    q_vecs = embed(q_docs, vocab, basis).select(F.col("doc_id").alias("id"), F.col("embedding").alias("values"))
    emb = cosine_top_k(q_vecs, post_vecs, k=k).select(
        F.col("query_id").alias("item_id"), "rank", F.col("match_id").alias("post_id"), F.greatest(F.col("score"), F.lit(0.0)).alias("similarity")
    ).withColumn("method", F.lit("embedding"))
    tf = tfidf_search(corpus, queries, k=k).withColumn("method", F.lit("tfidf"))
    both = emb.unionByName(tf)
    means = both.groupBy("method").agg(F.avg("similarity").alias("method_mean_similarity"))
    return both.join(means, "method").select("item_id", "method", "rank", "post_id", "similarity", "method_mean_similarity")
