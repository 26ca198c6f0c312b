"""Sentence embeddings of posts by the piece vectors of a pretrained encoder.

A word is cut into the longest known pieces from left to right; a text's embedding is the mean of
its pieces' vectors, scaled to length 1. The vocabulary is part of the model and small, so
every task gets all of it; texts are embedded in Arrow batches.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.posts import raw_posts
from kestrel.sources.tables import read_table

WORD = re.compile(r"[a-z0-9]+")
LATER = "##"  # marks pieces that continue a word


def cut_word(word: str, known: dict[str, int]) -> list[int]:
    """Numbers of the word's pieces; characters that no piece covers are passed over."""
    found, start = [], 0
    while start < len(word):
        mark = LATER if start else ""
        end = next((e for e in range(len(word), start, -1) if mark + word[start:e] in known), None)
        if end is not None:
            found.append(known[mark + word[start:end]])
        start = end or start + 1
    return found


def sentence_embeddings(posts: DataFrame, pieces: DataFrame) -> DataFrame:
    """(post_id, embedding) of every distinct post. Case and accents don't count. A text without
    a letter or digit, null included, gets the zero vector."""
    model = pieces.select("piece", "vector").dropDuplicates(["piece"]).orderBy("piece").toPandas()
    known = {piece: number for number, piece in enumerate(model["piece"])}
    vectors = np.stack(model["vector"].to_numpy())

    @F.pandas_udf("array<double>")
    def embed(texts: pd.Series) -> pd.Series:
        words: dict[str, list[int]] = {}
        out = []
        for text in texts:
            plain = unicodedata.normalize("NFKD", text or "").encode("ascii", "ignore").decode().lower()
            numbers = []
            for word in WORD.findall(plain):
                if word not in words:
                    words[word] = cut_word(word, known)
                numbers += words[word]
            total = vectors[numbers].sum(axis=0)
            out.append(total / (np.linalg.norm(total) or 1.0))
        return pd.Series(out)

    return posts.dropDuplicates(["post_id"]).select("post_id", embed("text").alias("embedding"))


def post_sentence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence embeddings of all posts."""
    return sentence_embeddings(raw_posts(spark, data_dir), read_table(spark, data_dir, "encoder_pieces"))
