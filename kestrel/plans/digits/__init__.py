"""Digit images: validation and scaling of pixel arrays with one-hot labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

N_CLASSES = 10
PIXEL_MAX = 255.0


def valid_image(channels: int = 1) -> Column:
    """A label in 0..9 and exactly height * width * channels pixel values."""
    label_ok = F.col("label").isNotNull() & F.col("label").between(0, N_CLASSES - 1)
    size_ok = F.size("pixels") == F.col("height") * F.col("width") * channels
    return F.coalesce(label_ok & size_ok, F.lit(False))


def scale_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows with pixels divided by 255 (values above 255 kept) and one-hot labels,
    and the quarantined invalid rows."""
    ok = valid_image()
    valid = images.where(ok).select(
        "image_id",
        "label",
        F.transform("pixels", lambda x: (x / PIXEL_MAX).cast("float")).alias("scaled"),
        F.transform(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)), lambda i: (i == F.col("label")).cast("int")).alias("one_hot"),
    )
    quarantine = images.where(~ok)
    return valid, quarantine


def raw_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images").select("image_id", "label", "height", "width", "pixels")


def digit_pixel_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled pixel arrays and one-hot labels of valid digit images."""
    return scale_images(raw_digits(spark, data_dir))[0]


def digit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit rows with a wrong pixel count or a missing or invalid label."""
    return scale_images(raw_digits(spark, data_dir))[1]


def digit_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per label of the valid digit rows."""
    valid = digit_pixel_scale(spark, data_dir)
    counts = valid.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = valid.count()
    return counts.withColumn("share", F.col("count") / F.lit(max(total, 1)))
