"""Moderation of posts as they stream in.

A moderator fitted once on past posts judges each new one: first by the classifier, then by
similarity to known harmful posts. Spark's stream state remembers which posts have been seen,
so a post is judged once however often it arrives. Each micro-batch writes folders of its own,
which a replay after a stop replaces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import clean_text
from kestrel.plans.posts import cleaned_posts, raw_posts
from kestrel.plans.posts.moderation import Moderator
from kestrel.plans.posts.retrieval import HARMFUL_CUTOFF
from kestrel.session import materialize, scratch_path
from kestrel.streaming import table_stream


def fit_on_history(spark: SparkSession, data_dir: str, cutoff: str = HARMFUL_CUTOFF) -> Moderator:
    """A moderator fitted on all posts created before ``cutoff``."""
    before = raw_posts(spark, data_dir).where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    docs = cleaned_posts(before).dropDuplicates(["post_id"]).withColumnRenamed("post_id", "doc_id")
    return Moderator.fit(docs.transform(materialize, "history"))


def start_review(posts: DataFrame, moderator: Moderator, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judges a stream of posts (post_id, text). ``out_dir``/decisions gets every post once,
    ``out_dir``/queue the flagged ones."""
    new = posts.select(F.col("post_id").alias("doc_id"), clean_text(F.col("text")).alias("clean_text")).dropDuplicates(["doc_id"])

    def judge(batch: DataFrame, batch_id: int) -> None:
        decided = moderator.decide(batch.transform(materialize, "arrived")).withColumnRenamed("doc_id", "post_id")
        decisions = f"{out_dir}/decisions/batch={batch_id}"
        decided.write.mode("overwrite").parquet(decisions)
        written = batch.sparkSession.read.parquet(decisions)
        written.where("decision != 'cleared'").write.mode("overwrite").parquet(f"{out_dir}/queue/batch={batch_id}")

    writer = new.writeStream.option("checkpointLocation", checkpoint).foreachBatch(judge)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def review_stream(
    spark: SparkSession,
    data_dir: str,
    moderator: Moderator,
    out_dir: str,
    checkpoint: str,
    cutoff: str = HARMFUL_CUTOFF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Judges all posts created from ``cutoff`` on that have arrived, and returns the decisions."""
    posts = table_stream(spark, data_dir, "posts", max_files_per_trigger).where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    start_review(posts, moderator, out_dir, checkpoint).awaitTermination()
    return spark.read.parquet(f"{out_dir}/decisions").select("post_id", "decision", "probability", "best_similarity")


def post_stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision per incoming post by a moderator fitted on the posts before."""
    base = scratch_path(spark, "review")
    return review_stream(spark, data_dir, fit_on_history(spark, data_dir), os.path.join(base, "out"), os.path.join(base, "checkpoint"))
