"""Cross-table ingestion checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

# Natural key of each raw table.
NATURAL_KEYS = {
    "sensor_readings": ["machine_id", "timestamp"],
    "daily_sales": ["store_id", "sale_date"],
    "patient_admissions": ["patient_id", "admission_date"],
    "posts": ["post_id"],
    "price_bars": ["ticker", "date"],
    "chat_events": ["event_id"],
    "digit_images": ["image_id"],
    "scan_images": ["image_id"],
    "scan_predictions": ["image_id", "model"],
    "model_scores": ["task", "model", "subject_id"],
}


def duplicate_counts(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Rows, rows beyond the first among exact copies (nulls and NaN equal, arrays element
    by element), and rows beyond the first per natural key. The row-level grouping collapses
    copies first, so the key-level count runs on the already-reduced table."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = rows.groupBy(*keys).agg(F.sum("_c").alias("_k"), F.count(F.lit(1)).alias("_d"))
    return per_key.agg(
        F.sum("_k").alias("rows"),
        F.sum(F.col("_d")).alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("_distinct_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("rows") - F.col("_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )


def table_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows and duplicate natural keys of every raw table."""
    parts = [duplicate_counts(read_table(spark, data_dir, t), t, k) for t, k in NATURAL_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)
