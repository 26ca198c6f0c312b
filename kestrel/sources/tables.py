"""Parquet table access by name inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Column selection and filters applied later are
    pushed into the parquet scan by Catalyst, so callers select only what they use."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns, so that aggregates skip them as pandas does."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in cols})


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail early, naming the missing columns, when a table lacks what a job needs."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df
