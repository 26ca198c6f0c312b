"""Social posts: class balance, category and engagement profiles, text cleaning and
character images. Text retrieval and moderation live in ``kestrel.plans.posts.retrieval``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from kestrel.sources.tables import read_table

LABEL_COLUMNS = ["hate_speech", "spam", "label"]


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def class_distribution(df: DataFrame, label_columns: list[str]) -> DataFrame:
    """Count and share per class of each label column, the max/min imbalance ratio and
    balanced class weights ``rows / (classes * count)``."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("label_column"), F.col(c).cast("int").alias("class")) for c in label_columns])))
    counts = long.groupBy("label_column", "class").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("label_column")
    rows = F.sum("count").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select(
        "label_column",
        "class",
        F.col("count").cast("bigint"),
        (F.col("count") / rows).alias("share"),
        (F.max("count").over(w) / F.min("count").over(w)).alias("imbalance"),
        (rows / (k * F.col("count"))).alias("class_weight"),
    )


def post_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance and balanced weights of the post label columns."""
    return class_distribution(raw_posts(spark, data_dir), LABEL_COLUMNS)


def top_values(df: DataFrame, columns: list[str], top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent values of each column (ties by value, null last)."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("column_name", "value", F.col("count").cast("bigint"), "rank")


def post_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent platforms, languages and authors."""
    return top_values(raw_posts(spark, data_dir), ["platform", "language", "author_id"])
