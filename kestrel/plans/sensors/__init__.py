"""Machine sensor readings: audit, hourly repair, window features, time split and a
single-sensor alarm rule as a baseline for failure models.

One machine may hold a large share of all raw readings at irregular times. Raw-row work
is therefore keyed by (machine, timestamp) or by (machine, hour), never by machine alone;
windows keyed by machine run only on the hourly grid, whose length per machine is set by
the fixed time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kestrel.session import materialize
from kestrel.operators import timeseries as T
from kestrel.operators.ranking import bucketed_rank
from kestrel.sources.tables import nan_to_null, read_table

SENSORS = ["sensor_00", "sensor_01", "sensor_02", "sensor_03", "sensor_04"]
KEY = ["machine_id"]
RAW_COLUMNS = ["reading_id", "machine_id", "timestamp", "received_at", *SENSORS, "machine_status"]
ARRIVAL = ["received_at", "reading_id"]
LAGS = [1, 3, 6, 12, 24]
# Cost of a missed failure and of a false alarm.
COST_FN, COST_FP = 10000.0, 500.0


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with NaN read as null."""
    return nan_to_null(read_table(spark, data_dir, "sensor_readings").select(*RAW_COLUMNS), SENSORS)


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Of readings sharing (machine, timestamp), the first to arrive, even if its values are
    null; exact re-deliveries vanish with it."""
    return T.keep_first(raw, ["machine_id", "timestamp"], ARRIVAL)


def hourly_clean(raw: DataFrame) -> DataFrame:
    """Gap-free hourly table per machine: grid from the machine's first kept timestamp in
    steps of one hour, off-grid readings dropped, sensors interpolated in time and filled
    forward then backward, and the failure label carried forward (0 before the first)."""
    kept = first_arrivals(raw)
    grid = T.time_grid(kept, KEY, "timestamp", "1 hour")
    on_grid = grid.join(kept, ["machine_id", "timestamp"], "left")
    filled = T.fill_linear(on_grid, KEY, "timestamp", T.elapsed_seconds("timestamp"), SENSORS)
    status = T.carry_forward(KEY, "timestamp", "machine_status", 0).cast("int")
    return filled.withColumn("machine_status", status).select("machine_id", "timestamp", *SENSORS, "machine_status")


def sensor_hourly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, gap-free, filled hourly sensor table per machine."""
    return hourly_clean(raw_readings(spark, data_dir))


def sensors_left_null(hourly: DataFrame) -> DataFrame:
    """Per machine, hours whose sensor value is still null (a sensor that never reported)."""
    return hourly.groupBy(*KEY).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in SENSORS])


def write_hourly_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Builds the hourly table, writes it as parquet and returns the written table."""
    hourly = sensor_hourly_clean(spark, data_dir)
    hourly.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def hour_features(v: Column, w: WindowSpec) -> dict[str, Column]:
    """Rolling, difference and lag features of a sensor's values ``v`` along the hours of ``w``;
    null where the value is."""
    w6, w24 = w.rowsBetween(-5, 0), w.rowsBetween(-23, 0)
    first_value = F.first(v).over(w.rowsBetween(Window.unboundedPreceding, 0))
    has = v.isNotNull()
    feats = {
        "mean_6": F.avg(v).over(w6),
        "mean_24": F.avg(v).over(w24),
        "std_6": F.coalesce(F.stddev_samp(v).over(w6), F.when(has, F.lit(0.0))),
        "diff_1": F.coalesce(v - F.lag(v, 1).over(w), F.when(has & F.lag(F.lit(1), 1).over(w).isNull(), F.lit(0.0))),
    }
    for k in LAGS:
        feats[f"lag_{k}"] = F.coalesce(F.lag(v, k).over(w), F.when(F.lag(F.lit(1), k).over(w).isNull(), first_value))
    return {name: F.when(has, e) for name, e in feats.items()}


def feature_table(hourly: DataFrame) -> DataFrame:
    """Long table of rolling, difference and lag features: one row per machine, hour and
    sensor. All features share one window specification per sensor, so Spark sorts each
    machine's hours once."""
    long = hourly.select(
        "machine_id",
        "timestamp",
        "machine_status",
        F.inline(F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value")) for c in SENSORS])),
    )
    feats = hour_features(F.col("value"), Window.partitionBy("machine_id", "sensor").orderBy("timestamp"))
    return long.select("machine_id", "timestamp", "sensor", "value", *[e.alias(name) for name, e in feats.items()], "machine_status")


def sensor_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly window features for every machine and sensor."""
    return feature_table(sensor_hourly_clean(spark, data_dir))


def time_split(hourly: DataFrame, train_share: float = 0.8, validation_share: float = 0.1) -> DataFrame:
    """Adds ``split`` by global (timestamp, machine_id) order: the first floor(0.8 n) rows are
    train plus validation, the last floor(0.1 * floor(0.8 n)) of those validation. The exact
    global position comes from per-hour counts (one small table) plus the rank within each
    hour, so no window spans the whole table."""
    at = F.col("timestamp")
    # Subtracting the parts below the hour keeps clear of the session's time zone, unlike date_trunc.
    hour = at - F.make_dt_interval(mins=F.minute(at), secs=F.extract(F.lit("SECOND"), at))
    ranked = bucketed_rank(
        hourly.withColumn("_all", F.lit(0)),
        ["_all"],
        hour,
        [F.col("timestamp"), F.col("machine_id")],
        rank_col="_pos",
        total_col="_n",
    )
    n = F.col("_n")
    n_fit = F.floor(n * train_share)
    n_val = F.floor(n_fit * validation_share)
    split = F.when(F.col("_pos") <= n_fit - n_val, "train").when(F.col("_pos") <= n_fit, "validation").otherwise("test")
    return ranked.withColumn("split", split).drop("_all", "_pos", "_n")


def sensor_time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, time range and positive rate of the train, validation and test hours."""
    split = time_split(sensor_hourly_clean(spark, data_dir))
    return split.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("machine_status") == 1).cast("bigint").alias("positives"),
        (F.count_if(F.col("machine_status") == 1) / F.count(F.lit(1))).alias("positive_rate"),
    )


def _gaps(distinct_ts: DataFrame) -> DataFrame:
    """Seconds between neighbouring distinct timestamps per machine. Neighbours are found
    within (machine, hour) chunks; the first timestamp of a chunk takes the last timestamp
    of the previous non-empty chunk from a small per-chunk table."""
    chunked = distinct_ts.withColumn("_chunk", F.date_trunc("hour", F.col("timestamp")))
    w = Window.partitionBy("machine_id", "_chunk").orderBy("timestamp")
    local = chunked.withColumn("_prev", F.lag("timestamp").over(w))
    chunk_ends = chunked.groupBy("machine_id", "_chunk").agg(F.max("timestamp").alias("_end"))
    wc = Window.partitionBy("machine_id").orderBy("_chunk")
    carry = chunk_ends.select("machine_id", "_chunk", F.lag("_end").over(wc).alias("_carry"))
    joined = local.join(carry, ["machine_id", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.where(prev.isNotNull()).select(
        "machine_id", (F.timestamp_diff("MICROSECOND", prev, F.col("timestamp")) / 1e6).alias("gap")
    )


def audit_readings(raw: DataFrame) -> DataFrame:
    """Per machine: nulls per column, duplicate timestamps, failure share, reading cadence
    (modal gap, other gaps, min and max gap) and near-constant sensors, as
    (machine_id, check, column, value) rows."""
    status = F.col("machine_status")
    per_machine = [F.struct(F.lit("missing").alias("check"), F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).cast("double").alias("value")) for c in [*SENSORS, "machine_status"]]
    per_machine.append(
        F.struct(F.lit("status_share").alias("check"), F.lit("machine_status").alias("column"), F.try_divide(F.count_if(status == 1), F.count(status)).alias("value"))
    )
    per_machine += [
        F.struct(F.lit("low_variance").alias("check"), F.lit(c).alias("column"), F.coalesce((F.stddev_samp(c) < 0.01).cast("double"), F.lit(0.0)).alias("value"))
        for c in SENSORS
    ]
    base = raw.groupBy(*KEY).agg(F.array(*per_machine).alias("r"), F.count(F.lit(1)).alias("_rows"))
    checks = base.select(*KEY, F.inline("r"))
    distinct_ts = raw.select("machine_id", "timestamp").distinct()
    n_ts = distinct_ts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_ts"))
    dups = base.join(n_ts, KEY).select(
        *KEY, F.lit("duplicate_timestamps").alias("check"), F.lit("*").alias("column"), (F.col("_rows") - F.col("_ts")).cast("double").alias("value")
    )
    # A repeated timestamp is a gap of 0 to its first row.
    repeats = dups.where("value > 0").select("machine_id", F.lit(0.0).alias("gap"), F.col("value").cast("bigint").alias("k"))
    counts = _gaps(distinct_ts).groupBy("machine_id", "gap").agg(F.count(F.lit(1)).alias("k")).unionByName(repeats)
    modal = counts.groupBy(*KEY).agg(
        F.min(F.struct((-F.col("k")).alias("negk"), F.col("gap").alias("gap"))).alias("_m"),
        F.sum("k").alias("_total"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
    )
    cadence = n_ts.join(modal, KEY, "left").select(
        *KEY,
        F.col("_m.gap").alias("modal_gap"),
        (F.col("_total") + F.col("_m.negk")).cast("double").alias("other_gaps"),
        "min_gap",
        "max_gap",
    )
    cad_long = cadence.select(
        *KEY,
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.lit("timestamp").alias("column"), F.col(c).cast("double").alias("value")) for c in ["modal_gap", "other_gaps", "min_gap", "max_gap"]])),
    )
    return checks.unionByName(dups).unionByName(cad_long)


def sensor_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-machine audit of raw readings."""
    return audit_readings(raw_readings(spark, data_dir))



def fill_share(raw: DataFrame) -> DataFrame:
    """Per machine and sensor: grid hours, hours with an observed reading, hours filled by
    interpolation or carrying, and the filled share. Tells how much of the repaired hourly
    table is measured rather than reconstructed."""
    kept = first_arrivals(raw)
    grid = T.time_grid(kept, KEY, "timestamp", "1 hour")
    on_grid = grid.join(kept, ["machine_id", "timestamp"], "left")
    long = on_grid.select("machine_id", F.inline(F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).isNotNull().alias("seen")) for c in SENSORS])))
    agg = long.groupBy("machine_id", "sensor").agg(F.count(F.lit(1)).alias("grid_hours"), F.count_if("seen").alias("observed_hours"))
    return agg.select(
        "machine_id", "sensor", F.col("grid_hours").cast("bigint"), F.col("observed_hours").cast("bigint"),
        (F.col("grid_hours") - F.col("observed_hours")).cast("bigint").alias("filled_hours"),
        ((F.col("grid_hours") - F.col("observed_hours")) / F.col("grid_hours")).alias("filled_share"),
    )


def sensor_fill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed versus reconstructed hours of every machine and sensor on the hourly grid."""
    return fill_share(raw_readings(spark, data_dir))
