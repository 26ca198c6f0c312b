"""Temperature scaling of the scan classifiers' probabilities, and triage by the result.

A model's probabilities are raised to the power 1/T and rescaled. The temperature T with the
least mean log loss on labelled images is found from the slope of the loss, which grows with
the power: each pass over the images measures it at several powers and narrows their range.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.scans import CLASSES, EPS, tier_of, triage
from kestrel.session import materialize
from kestrel.sources.tables import read_table

MIN_TEMPERATURE, MAX_TEMPERATURE = 0.05, 20.0
STEPS = 16  # parts that a pass divides the range into
PASSES = 5  # leaves the range of log T at 6 / 16**5
FLAT = 1e-12  # slopes below it are rounding errors


def _scaled(power: Column) -> tuple[list[Column], list[Column]]:
    """Logarithms of a row's probabilities, and their unscaled weights at a power. The largest
    probability has weight 1, so that no weight overflows."""
    top = F.log(F.array_max("probs") + EPS)
    logs = [F.log(F.col("probs")[k] + EPS) for k in range(len(CLASSES))]
    return logs, [F.exp(power * (x - top)) for x in logs]


def _true_log() -> Column:
    position = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("true_label"))
    return F.log(F.element_at("probs", position.cast("int")) + EPS)


def fit_temperatures(labelled: DataFrame) -> DataFrame:
    """(model, temperature) from rows of (model, probs, true_label). A model whose loss is the
    same at every temperature gets 1."""
    rows = labelled.select("model", "probs", "true_label").transform(materialize, "labelled")
    ends = {"low": -log(MAX_TEMPERATURE), "high": -log(MIN_TEMPERATURE)}
    ranges = rows.select("model").distinct().select("model", *[F.lit(v).alias(c) for c, v in ends.items()], F.lit(False).alias("flat"))
    for turn in range(PASSES):
        ranges = ranges.transform(materialize, "ranges")
        step = (F.col("high") - F.col("low")) / STEPS
        tried = rows.join(ranges, "model").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))
        logs, weights = _scaled(F.exp(F.col("low") + F.col("k") * step))
        gaps = [w * (x - _true_log()) for w, x in zip(weights, logs)]
        slope = sum(gaps[1:], gaps[0]) / sum(weights[1:], weights[0])
        slopes = tried.groupBy("model", "low", "high", "flat", "k").agg(F.avg(slope).alias("slope"))
        # The loss falls up to the last power with a negative slope.
        last = F.coalesce(F.max(F.when(F.col("slope") < 0, F.col("k"))), F.lit(0))
        level = F.max(F.abs("slope")) <= FLAT
        found = slopes.groupBy("model", "low", "high", "flat").agg(last.alias("last"), level.alias("level"))
        low = F.col("low") + F.col("last") * step
        ranges = found.select(
            "model", low.alias("low"), F.least(low + step, "high").alias("high"), (F.col("level") if turn == 0 else F.col("flat")).alias("flat")
        )
    return ranges.select("model", F.when(F.col("flat"), 1.0).otherwise(F.exp(-(F.col("low") + F.col("high")) / 2)).alias("temperature"))


def calibrate(scored: DataFrame) -> DataFrame:
    """Adds a model's ``temperature`` and the ``calibrated`` largest probability to triaged
    scans. Models without labelled images keep their probabilities."""
    fitted = fit_temperatures(scored.where(F.col("true_label").isNotNull())).transform(materialize, "temperatures")
    _, weights = _scaled(1 / F.col("temperature"))
    joined = scored.join(fitted, "model", "left").withColumn("temperature", F.coalesce("temperature", F.lit(1.0)))
    return joined.withColumn("calibrated", 1 / sum(weights[1:], weights[0]))


def calibration_losses(scored: DataFrame) -> DataFrame:
    """Mean log loss per model on labelled images, before and after calibration."""
    rows = calibrate(scored).where(F.col("true_label").isNotNull())

    def loss(power: Column) -> Column:
        logs, weights = _scaled(power)
        top = F.log(F.array_max("probs") + EPS)
        return F.avg(F.log(sum(weights[1:], weights[0])) - power * (_true_log() - top))

    return rows.groupBy("model").agg(loss(F.lit(1.0)).alias("loss_before"), loss(1 / F.col("temperature")).alias("loss_after"))


def scored_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    images = read_table(spark, data_dir, "scan_images").select("image_id", "label")
    return triage(images, read_table(spark, data_dir, "scan_predictions")).transform(materialize, "scans")


def scan_calibrated_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing of every scored image by calibrated confidence, beside the uncalibrated tier."""
    return calibrate(scored_scans(spark, data_dir)).select(
        "image_id",
        "model",
        "temperature",
        "predicted_label",
        F.col("calibrated").alias("confidence"),
        tier_of(F.col("predicted_label"), F.col("calibrated")).alias("tier"),
        F.col("tier").alias("raw_tier"),
    )
