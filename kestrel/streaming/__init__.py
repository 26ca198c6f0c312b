"""Structured Streaming jobs: first-arrival deduplication of sensor readings, live hourly
sensor summaries, per-store daily revenue totals and row-wise post text cleaning.

Every job reads a table folder as a file stream, keeps its progress in a checkpoint
folder and writes to a sink folder, so a stopped job resumes without losing or repeating
rows. ``run_*`` functions drive a job until the available input is consumed and return
the sink table; a caller on a live feed starts the same queries with another trigger.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from kestrel.operators.timeseries import keep_first
from kestrel.session import materialize, scratch_path

SENSORS = ["sensor_00", "sensor_01", "sensor_02", "sensor_03", "sensor_04"]
READING_COLUMNS = ["reading_id", "machine_id", "timestamp", "received_at", *SENSORS, "machine_status"]


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` as a stream, oldest file first, whether it is one
    file or a folder of part files. The braces make the path a pattern, which file streams
    need to accept a single file."""
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None before anything has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _append_first_arrivals(spark: SparkSession, out_dir: str, keys: list[str], arrival: list[str]):
    """foreachBatch writer: the earliest arrival per key within the micro-batch, minus keys
    already in the sink, appended to the sink partitioned by month. Keys already written are
    found by an anti-join against the sink's partitions for the months the batch touches, so a
    replayed batch writes nothing twice and a late repeat never adds a second row."""

    def write(batch: DataFrame, batch_id: int) -> None:
        first = keep_first(batch.select(*READING_COLUMNS), keys, arrival).withColumn("month", F.trunc("timestamp", "month"))
        sink = _existing(spark, out_dir)
        if sink is not None:
            months = first.select("month").distinct()
            written = sink.join(months, "month", "left_semi").select(*keys)
            first = first.join(written, keys, "left_anti")
        first.write.mode("append").partitionBy("month").parquet(out_dir)

    return write


def start_dedup(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """First-arrival deduplication per (machine_id, timestamp) into a sink partitioned by month.
    The input must arrive in (received_at, reading_id) order across micro-batches; within a
    micro-batch the earliest arrival wins."""
    writer = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_append_first_arrivals(spark, out_dir, ["machine_id", "timestamp"], ["received_at", "reading_id"]))
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def hourly_summary(deduped: DataFrame) -> DataFrame:
    """Per machine and clock hour: readings, means of non-null non-NaN sensors, and the
    largest machine status."""
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    aggs += [F.avg(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(f"avg_{c}") for c in SENSORS]
    aggs.append(F.max("machine_status").alias("failing"))
    # Taking minutes and seconds off keeps clear of the session's time zone, unlike date_trunc.
    hour = F.expr("timestamp - make_dt_interval(0, 0, extract(MINUTE FROM timestamp), extract(SECOND FROM timestamp))")
    return deduped.groupBy("machine_id", hour.alias("hour")).agg(*aggs)


def _replace_groups(spark: SparkSession, out_dir: str, keys: list[str], time: str):
    """foreachBatch writer: puts a micro-batch's changed groups in the place of their earlier
    state, rewriting only the months they belong to. A replayed batch writes the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("month", F.trunc(time, "month")).transform(materialize, "changed")
        sink = _existing(spark, out_dir)
        if sink is not None:
            same_months = sink.join(changed.select("month").distinct(), "month", "left_semi")
            others = same_months.join(changed.select(*keys), keys, "left_anti")
            changed = changed.unionByName(others).transform(materialize, "changed")
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out_dir)

    return write


def start_aggregate(agg: DataFrame, out_dir: str, checkpoint: str, keys: list[str], time: str, available_now: bool = True) -> StreamingQuery:
    """Keeps a streaming aggregate's current result in ``out_dir``, partitioned by the month of
    column ``time``; late rows update their groups in the state store and in the table."""
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_replace_groups(agg.sparkSession, out_dir, keys, time))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def daily_totals(submissions: DataFrame) -> DataFrame:
    """Per store and day: entries, sum of non-null revenue (null when none), last submission."""
    return submissions.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("sales").alias("sales_total"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def start_append(frame: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def run_sensor_dedup(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    source = table_stream(spark, data_dir, "sensor_readings", max_files_per_trigger)
    _finish(start_dedup(spark, source, out_dir, checkpoint))
    return spark.read.parquet(out_dir).select(*READING_COLUMNS, "month")


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams sensor readings through first-arrival deduplication into a fresh sink under
    the shared checkpoint folder and returns the sink table."""
    base = scratch_path(spark, "sensor-dedup")
    return run_sensor_dedup(spark, data_dir, os.path.join(base, "data"), os.path.join(base, "checkpoint")).drop("month")


def sensor_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams deduplicated readings into per-machine hourly summaries and returns them."""
    base = scratch_path(spark, "sensor-hourly")
    dedup_dir = os.path.join(base, "dedup")
    deduped = run_sensor_dedup(spark, data_dir, dedup_dir, os.path.join(base, "dedup-checkpoint"))
    source = spark.readStream.schema(deduped.schema).parquet(dedup_dir)
    out = os.path.join(base, "hourly")
    _finish(start_aggregate(hourly_summary(source), out, os.path.join(base, "hourly-checkpoint"), ["machine_id", "hour"], "hour"))
    return spark.read.parquet(out).select(
        "machine_id", "hour", "n_readings", *[f"avg_{c}" for c in SENSORS], F.col("failing").cast("int")
    )


def sales_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams revenue submissions into per-store daily totals and returns them."""
    base = scratch_path(spark, "sales-daily")
    out = os.path.join(base, "totals")
    source = table_stream(spark, data_dir, "daily_sales")
    _finish(start_aggregate(daily_totals(source), out, os.path.join(base, "checkpoint"), ["store_id", "sale_date"], "sale_date"))
    return spark.read.parquet(out).drop("month")
