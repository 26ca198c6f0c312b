"""Medical scan classifiers: triage by confidence, miss risk, confusion counts,
per-class reports, subgroup recall, losses and a class-balanced training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.metrics import confusion_matrix, safe_ratio
from kestrel.operators.ranking import bucketed_rank, hash_bucket, seeded_hash
from kestrel.sources.tables import read_table

# Class order of the probability vectors.
CLASSES = ["normal", "benign", "inflammatory", "malignant", "artifact"]
DANGEROUS = "malignant"
AUTO_CONFIDENCE = 0.85
REVIEW_CONFIDENCE = 0.5
TIERS = ["automatic", "review", "reject"]
EPS = 1e-9


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """The latest prediction per (image, model), largest prediction_id on a tie; pairs whose
    latest prediction has no probabilities are dropped."""
    latest = predictions.groupBy("image_id", "model").agg(
        F.max_by(F.col("probs"), F.struct("scored_at", "prediction_id")).alias("probs")
    )
    return latest.where(F.col("probs").isNotNull())


def tier_of(predicted: Column, confidence: Column) -> Column:
    """Where a scan goes: the dangerous class always to review, others by confidence."""
    return (
        F.when(predicted == DANGEROUS, "review")
        .when(confidence >= AUTO_CONFIDENCE, "automatic")
        .when(confidence >= REVIEW_CONFIDENCE, "review")
        .otherwise("reject")
    )


def triage(images: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predicted class, confidence and tier for every scored image and model: the dangerous
    class always goes to review, others by confidence."""
    latest = latest_predictions(predictions)
    conf = F.array_max("probs")
    idx = F.array_position("probs", conf)
    names = F.array(*[F.lit(c) for c in CLASSES])
    predicted = F.element_at(names, idx.cast("int"))
    scored = latest.select(
        "image_id", "model", "probs", predicted.alias("predicted_label"), conf.alias("confidence"), tier_of(predicted, conf).alias("tier")
    )
    return scored.join(images.select("image_id", F.col("label").alias("true_label")), "image_id", "left")


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    images = read_table(spark, data_dir, "scan_images").select("image_id", "hospital", "image_quality", "label")
    preds = read_table(spark, data_dir, "scan_predictions").select("prediction_id", "image_id", "model", "scored_at", "probs")
    return images, preds


def scan_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic, review or reject routing of every scored image per model."""
    images, preds = _inputs(spark, data_dir)
    return triage(images, preds).select("image_id", "model", "predicted_label", "confidence", "tier", "true_label")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    images, preds = _inputs(spark, data_dir)
    return triage(images, preds).where(F.col("true_label").isNotNull())


def scan_false_negative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangerous scans the policy would pass automatically, per model and tier."""
    rows = _labelled(spark, data_dir)
    is_bad = F.col("true_label") == DANGEROUS
    missed = is_bad & (F.col("predicted_label") != DANGEROUS) & (F.col("tier") == "automatic")
    counts = rows.groupBy("model", "tier").agg(
        F.count(F.lit(1)).alias("n_images"), F.count_if(is_bad).alias("n_malignant"), F.count_if(missed).alias("missed_malignant")
    )
    grid = rows.select("model").distinct().select("model", F.explode(F.array(*[F.lit(t) for t in TIERS])).alias("tier"))
    out = grid.join(counts, ["model", "tier"], "left").fillna(0, ["n_images", "n_malignant", "missed_malignant"])
    return out.select(
        "model",
        "tier",
        F.col("n_images").cast("bigint"),
        F.col("n_malignant").cast("bigint"),
        F.col("missed_malignant").cast("bigint"),
        safe_ratio(F.col("missed_malignant"), F.col("n_malignant"), None).alias("miss_rate"),
    )


def scan_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-class confusion counts per model, all 25 cells present."""
    return confusion_matrix(_labelled(spark, data_dir), ["model"], "true_label", "predicted_label", CLASSES)


def class_report(cm: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support from confusion counts, plus accuracy and
    macro and weighted averages."""
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0))
    support = cm.groupBy(*keys, F.col("actual").alias("class")).agg(F.sum("count").alias("support"), correct.alias("tp"))
    predicted = cm.groupBy(*keys, F.col("predicted").alias("class")).agg(F.sum("count").alias("n_pred"))
    per = support.join(predicted, [*keys, "class"])
    p = safe_ratio(F.col("tp"), F.col("n_pred"))
    r = safe_ratio(F.col("tp"), F.col("support"))
    per = per.select(*keys, "class", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    total = F.sum("support")
    summary = per.groupBy(*keys).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"),
        (F.sum("tp") / total).alias("acc"),
        total.alias("n"),
    )
    macro = summary.select(*keys, F.lit("macro_avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = summary.select(*keys, F.lit("weighted_avg").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support"))
    acc = summary.select(*keys, F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"), F.col("n").alias("support"))
    base = per.select(*keys, "class", "precision", "recall", "f1", "support")
    out = base.unionByName(macro).unionByName(weighted).unionByName(acc)
    return out.withColumn("support", F.col("support").cast("bigint"))


def scan_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged classification metrics per scan model."""
    return class_report(scan_confusion_matrix(spark, data_dir), ["model"])


def scan_subgroup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix and per-class recall by hospital and by image quality, per model."""
    images, _ = _inputs(spark, data_dir)
    rows = _labelled(spark, data_dir).join(images.select("image_id", "hospital", "image_quality"), "image_id")
    grouped = rows.select(
        "model", "true_label", "predicted_label",
        F.inline(F.array(
            F.struct(F.lit("hospital").alias("group_type"), F.col("hospital").alias("group")),
            F.struct(F.lit("image_quality").alias("group_type"), F.coalesce(F.col("image_quality"), F.lit("unknown")).alias("group")),
        )),
    )
    keys = ["group_type", "group", "model"]
    counts = grouped.groupBy(*keys, F.col("true_label").alias("class")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("true_label") == F.col("predicted_label")).alias("hit")
    )
    sizes = grouped.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    grid = sizes.select(*keys, "_n", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    out = grid.join(counts, [*keys, "class"], "left").fillna(0, ["support", "hit"])
    return out.select(
        *keys, "class", F.col("support").cast("bigint"), (F.col("support") / F.col("_n")).alias("share"),
        safe_ratio(F.col("hit"), F.col("support"), None).alias("recall"),
    )


def scan_class_recall_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class recall of the two scanners side by side, with each one's weakest class."""
    rep = scan_classification_report(spark, data_dir).where(F.col("class").isin(*CLASSES))
    wide = rep.groupBy("class").agg(
        F.max(F.when(F.col("model") == "scanner_v1", F.col("recall"))).alias("recall_v1"),
        F.max(F.when(F.col("model") == "scanner_v2", F.col("recall"))).alias("recall_v2"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("class"))
    better = F.when(F.col("recall_v1") > F.col("recall_v2"), "scanner_v1").when(F.col("recall_v2") > F.col("recall_v1"), "scanner_v2").when(
        F.col("recall_v1") == F.col("recall_v2"), "tie"
    )
    w1 = Window.orderBy(F.col("recall_v1").asc_nulls_last(), order)
    w2 = Window.orderBy(F.col("recall_v2").asc_nulls_last(), order)
    return wide.select(
        "class", "recall_v1", "recall_v2", better.alias("better"),
        (F.row_number().over(w1) == 1).alias("weakest_v1"), (F.row_number().over(w2) == 1).alias("weakest_v2"),
    )


def scan_loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal loss, cross-entropy and accuracy per model on labelled images."""
    rows = _labelled(spark, data_dir)
    pos = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("true_label")).cast("int")
    p = F.element_at("probs", pos)
    ln = F.log(p + F.lit(EPS))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(-F.pow(1 - p, 2) * ln).alias("focal_loss"),
        F.avg(-ln).alias("cross_entropy"),
        F.avg((F.col("predicted_label") == F.col("true_label")).cast("double")).alias("accuracy"),
    )


def balanced_sample(labelled: DataFrame, label: str, classes: list[str], seed: int = 42) -> DataFrame:
    """N draws with replacement (N labelled rows), split into equal class quotas (the first
    N mod k classes one more), each draw picking a row of its class uniformly by a seeded
    hash. Draw slots come from the rows themselves, so the work is spread like the data."""
    k = len(classes)
    base = labelled.withColumn("_h", seeded_hash(seed, "image_id"))
    members = bucketed_rank(
        base, [label], hash_bucket(F.col("_h")), [F.col("_h"), F.col("image_id")], rank_col="_idx", total_col="_m"
    ).select("image_id", label, (F.col("_idx") - 1).alias("_idx"))
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    slots = bucketed_rank(
        base.withColumn("_all", F.lit(0)), ["_all"], hash_bucket(F.col("_h")), [F.col("_h"), F.col("image_id")],
        rank_col="draw_id", total_col="_n",
    ).select("draw_id", "_n")
    n = F.col("_n")
    q, extra = F.floor(n / k), n % k
    # Class j owns draw ids (start_j, start_j + quota_j]; start_j = j*q + min(j, extra).
    class_rows = F.array(*[
        F.struct(F.lit(c).alias(label), (F.lit(j) * q + F.least(F.lit(j), extra)).alias("_start"), (q + F.when(F.lit(j) < extra, 1).otherwise(0)).alias("_quota"))
        for j, c in enumerate(classes)
    ])
    owner = F.filter(class_rows, lambda s: (F.col("draw_id") > s["_start"]) & (F.col("draw_id") <= s["_start"] + s["_quota"]))[0]
    drawn = slots.withColumn("_o", owner).select("draw_id", F.col(f"_o.{label}").alias(label))
    drawn = drawn.join(sizes, label, "left")
    pick = F.pmod(seeded_hash(seed + 1, F.col("draw_id")), F.col("_m"))
    drawn = drawn.withColumn("_idx", pick)
    out = drawn.join(members, [label, "_idx"], "left")
    return out.select(F.col("draw_id").cast("bigint"), "image_id", label)


def scan_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced sample with replacement of labelled scans."""
    images, _ = _inputs(spark, data_dir)
    labelled = images.where(F.col("label").isNotNull()).select("image_id", "label")
    return balanced_sample(labelled, "label", CLASSES, seed=42)

