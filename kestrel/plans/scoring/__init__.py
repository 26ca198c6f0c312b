"""Evaluation and decision reports over a table of scored binary models.

The input has one row per (task, model, subject) with split, 0/1 label and probability.
All reports are exact: ranks and thresholds come from per-score counts, never from
binned approximations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from kestrel.operators import metrics as M
from kestrel.sources.tables import read_table

GROUP = ["task", "model", "split"]
SCORE_COLUMNS = ["task", "model", "split", "subject_id", "label", "score"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").select(*SCORE_COLUMNS)


def binary_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts at 0.5, precision, recall, F1, AUC, average precision and log loss per
    task, model and split."""
    return M.binary_metrics(_scores(spark, data_dir), GROUP)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC point per task, model, split and distinct score."""
    return M.roc_curve(_scores(spark, data_dir), GROUP)


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One precision-recall point per task, model, split and distinct score."""
    return M.pr_curve(_scores(spark, data_dir), GROUP)


def constant_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What always predicting negative scores per task and split, each subject counted once."""
    subjects = (
        _scores(spark, data_dir)
        .groupBy("task", "split", "subject_id")
        .agg(F.max("label").alias("label"))
    )
    agg = subjects.groupBy("task", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")
    )
    zero = F.lit(0.0)
    return agg.select(
        "task",
        "split",
        F.col("n").cast("bigint"),
        F.col("positives").cast("bigint"),
        ((F.col("n") - F.col("positives")) / F.col("n")).alias("accuracy"),
        (F.col("n") - F.col("positives")).cast("bigint").alias("tn"),
        F.col("positives").cast("bigint").alias("fn"),
        zero.alias("precision"),
        zero.alias("recall"),
        zero.alias("f1"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competing models of each task ranked by validation AUC; rank 1 is the one to deploy."""
    scores = _scores(spark, data_dir).where(F.col("split").isin("validation", "test"))
    auc = M.roc_auc(scores, GROUP)
    wide = auc.groupBy("task", "model").agg(
        F.max(F.when(F.col("split") == "validation", F.col("auc"))).alias("validation_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"),
    )
    models = scores.select("task", "model").distinct()
    wide = models.join(wide, ["task", "model"], "left")
    w = Window.partitionBy("task").orderBy(F.col("validation_auc").desc_nulls_last(), F.col("model").asc())
    ranked = wide.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("task", "model", "validation_auc", "test_auc", "rank", (F.col("rank") == 1).alias("chosen"))


def _churn_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return _scores(spark, data_dir).where(
        (F.col("task") == "churn") & (F.col("model") == model) & F.col("score").isNotNull()
    )
