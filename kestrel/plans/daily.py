"""Repaired daily series of any time-stamped table, without naming its columns.

Time and measures are found by type, name or prefix, so a new source needs no code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from kestrel.operators import timeseries as T
from kestrel.sources.tables import read_table

# What a column is called when it holds what a business counts.
MEASURE_WORDS = ("sale", "revenue", "order")
# Sources, and the prefix of their measures where all of them are wanted.
SOURCES = {"sensor_readings": "sensor", "daily_sales": None, "patient_admissions": None, "posts": None, "price_bars": None}


def time_column(rows: DataFrame) -> str | None:
    """The first column of a date or timestamp type."""
    return next((f.name for f in rows.schema if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))), None)


def measure_columns(rows: DataFrame, prefix: str | None = None) -> list[str]:
    """Numeric columns that aren't ids: all that start with ``prefix``, or without one the
    first whose name tells of sales, revenue or orders, else the first of all."""
    numeric = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and not f.name.endswith("_id")]
    if prefix is not None:
        return [name for name in numeric if name.startswith(prefix)]
    telling = [name for name in numeric if any(word in name.lower() for word in MEASURE_WORDS)]
    return (telling or numeric)[:1]


def daily_series(rows: DataFrame, time: str, measures: list[str]) -> DataFrame:
    """(measure, day, value, filled): a measure's sum per day, over every date from the table's
    first to its last. Days without a value of their own are interpolated, at the ends carried,
    and marked as filled; a measure without any value stays null."""
    sums = [F.sum(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))).alias(name) for name in measures]
    per_day = rows.where(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day")).agg(*sums)
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in measures]))
    known = per_day.select("day", each)
    on_grid = T.time_grid(known, ["measure"], "day", "1 day").join(known, ["measure", "day"], "left")
    marked = on_grid.withColumn("filled", F.col("value").isNull())
    return T.fill_linear(marked, ["measure"], "day", T.elapsed_days("day"), ["value"]).select("measure", "day", "value", "filled")


def source_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series of every source that has a time and a measure."""
    found = []
    for source, prefix in SOURCES.items():
        rows = read_table(spark, data_dir, source)
        time, measures = time_column(rows), measure_columns(rows, prefix)
        if time and measures:
            found.append(daily_series(rows, time, measures).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, found)
