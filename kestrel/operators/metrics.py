"""Exact evaluation of binary scores: confusion counts, AUC, curves, average precision, loss.

Every rank-based metric is computed from one aggregated table with a row per group and
distinct score (positive and negative counts). Rows are collapsed with a partial
aggregate before any shuffle; the running counts over scores are bucketed prefix sums,
so neither the number of rows nor the number of distinct scores of a group puts the
group into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import bucketed_running_sums

EPS = 1e-9


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """Harmonic mean of precision and recall, 0 when both are 0."""
    return safe_ratio(2 * tp, 2 * tp + fp + fn)


def score_counts(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per group and distinct non-null score with ``pos`` and ``neg`` counts.
    A row is positive when its label is 1."""
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(*keys, F.col(score).cast("double").alias("score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("neg", F.col("n_rows") - F.col("pos"))
        .drop("n_rows")
    )


def cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds running ``cum_pos``/``cum_neg`` (rows scoring at or above each distinct score)
    and group totals ``n_pos``/``n_neg``. The running sums are bucketed prefix sums, so a
    group with very many distinct scores is still spread over many tasks."""
    running = bucketed_running_sums(counts, keys, "score", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return running.join(totals, list(keys))


def binary_metrics(
    df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """Per group: n, confusion counts at ``score >= threshold``, precision, recall and F1 of the
    positive class (0 on a zero denominator), exact AUC with ties counting half (null without
    both classes), average precision (null without positives) and log loss."""
    cum = cumulative_counts(score_counts(df, keys, label, score), keys)
    s = F.col("score")
    at_or_above = s >= F.lit(threshold)
    agg = cum.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum(F.when(at_or_above, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(at_or_above, F.col("neg")).otherwise(0)).alias("fp"),
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.sum(F.col("neg") * (F.col("cum_pos") - 0.5 * F.col("pos"))).alias("auc_num"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap_num"),
        F.sum(
            F.col("pos") * F.log(s + F.lit(EPS)) + F.col("neg") * F.log(F.lit(1.0) - s + F.lit(EPS))
        ).alias("ll_sum"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_pos") - tp
    tn = F.col("n_neg") - fp
    return agg.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        f1_from_counts(tp, fp, fn).alias("f1"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.when(F.col("n_pos") > 0, F.col("ap_num") / F.col("n_pos")).alias("average_precision"),
        (-F.col("ll_sum") / F.col("n")).alias("log_loss"),
    )


def roc_auc(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group, ties counting half; null without both classes."""
    return binary_metrics(df, keys, label, score).select(*keys, "auc")


def roc_curve(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """False and true positive rate at every distinct score taken as threshold."""
    cum = cumulative_counts(score_counts(df, keys, label, score), keys)
    return cum.select(
        *keys,
        F.col("score").alias("threshold"),
        safe_ratio(F.col("cum_neg"), F.col("n_neg"), None).alias("fpr"),
        safe_ratio(F.col("cum_pos"), F.col("n_pos"), None).alias("tpr"),
    )


def pr_curve(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, with prevalence as the no-skill line."""
    cum = cumulative_counts(score_counts(df, keys, label, score), keys)
    return cum.select(
        *keys,
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        safe_ratio(F.col("cum_pos"), F.col("n_pos"), None).alias("recall"),
        (F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))).alias("prevalence"),
    )


def threshold_sweep(
    df: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float],
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Confusion counts at every threshold of a fixed grid, predicting positive at
    ``score >= t``. Each distinct score is placed once in the grid cell of the largest
    threshold it reaches; running sums over the grid give the counts, so rows are never
    rescanned per threshold."""
    grid = sorted(float(t) for t in thresholds)
    grid_col = F.array(*[F.lit(t) for t in grid])
    counts = score_counts(df, keys, label, score)
    cell = F.size(F.filter(grid_col, lambda t: t <= F.col("score"))) - 1
    cell_sums = (
        counts.withColumn("idx", cell)
        .where(F.col("idx") >= 0)
        .groupBy(*keys, "idx")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    groups = totals.select(*keys, "n_pos", "n_neg", F.posexplode(grid_col).alias("idx", "threshold"))
    joined = groups.join(cell_sums, [*keys, "idx"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*keys).orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tp = F.sum("pos").over(w)
    fp = F.sum("neg").over(w)
    swept = joined.select(*keys, "threshold", "n_pos", "n_neg", tp.alias("tp"), fp.alias("fp"))
    return swept.select(
        *keys,
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.col("n_pos") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("n_neg") - F.col("fp")).cast("bigint").alias("tn"),
    )


def two_place_grid(lo: int = 5, hi: int = 95) -> list[float]:
    """Thresholds ``i / 100`` for ``i = lo..hi``, as exact two-place values."""
    return [i / 100 for i in range(lo, hi + 1)]


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str, classes: Sequence
) -> DataFrame:
    """Counts per (actual, predicted) class pair, every pair of ``classes`` present."""
    values = F.array(*[F.lit(c) for c in classes])
    counts = df.groupBy(*keys, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = (
        df.select(*keys)
        .distinct()
        .select(*keys, F.explode(values).alias("actual"))
        .select(*keys, "actual", F.explode(values).alias("predicted"))
    )
    return cells.join(counts, [*keys, "actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def regression_errors(errors: DataFrame, keys: Sequence[str], actual: str, forecast: str) -> DataFrame:
    """MAE and RMSE over all rows, MAPE (percent) over rows with ``actual > 1``."""
    e = F.col(actual) - F.col(forecast)
    return errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col(actual) > 1, F.abs(e) / F.col(actual)))).alias("mape"),
    )
