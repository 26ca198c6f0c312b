"""Laws of post moderation: in one job, on a stream, and month by month."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans.posts import  raw_posts, review


@pytest.fixture(scope="module")
def moderator(spark, small_dir):
    return review.fit_on_history(spark, small_dir)


def test_a_stream_in_parts_decides_as_one_batch(spark, small_dir, moderator, tmp_path):
    whole = review.review_stream(spark, small_dir, moderator, str(tmp_path / "whole"), str(tmp_path / "whole-checkpoint"))
    incoming = raw_posts(spark, small_dir)
    folder = tmp_path / "in" / "posts.parquet"
    found = None
    for part in range(2):  # the second start resumes, and brings all posts of the first again
        some = incoming.where(F.col("post_id") % 2 <= part).withColumn("label", F.lit(part))
        some.repartition(2).write.mode("append").parquet(str(folder))
        found = review.review_stream(spark, str(tmp_path / "in"), moderator, str(tmp_path / "parts"), str(tmp_path / "parts-checkpoint"), max_files_per_trigger=1)
    rounded = ["post_id", "decision", F.round("probability", 9).alias("p"), F.round("best_similarity", 9).alias("s")]
    assert sorted(map(str, found.select(*rounded).collect())) == sorted(map(str, whole.select(*rounded).collect()))
    assert found.count() == incoming.where("created_at >= '2024-05-01'").select("post_id").distinct().count()
    queue = spark.read.parquet(os.path.join(str(tmp_path / "parts"), "queue"))
    assert queue.count() == found.where("decision != 'cleared'").count()


def test_decisions_follow_their_numbers(spark, moderator):
    # Made-up posts: one without letters, one without a known word.
    docs = spark.createDataFrame([(1, ""), (2, "zzqx")], "doc_id long, clean_text string")
    found = {r["doc_id"]: r for r in moderator.decide(docs).collect()}
    assert tuple(found[1])[1:] == ("cleared", None, None)
    assert found[2]["probability"] is not None
