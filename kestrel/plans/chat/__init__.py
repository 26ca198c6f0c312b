"""Support chat events: timestamp repair, customer churn features, correlations,
histograms, recent-event sequences and category profiles.

Customers have a bounded number of events each, so windows partitioned by customer are
small; everything else is an aggregation with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import map_values
from kestrel.plans.prices import histogram
from kestrel.sources.tables import read_table

EVENT_COLUMNS = [
    "event_id", "customer_id", "timestamp", "intent", "sentiment", "channel",
    "response_time_min", "resolved", "session_id", "churned_30d",
]
REPAIRED_COLUMNS = [
    "event_id", "customer_id", "ts", "intent", "sentiment", "channel",
    "response_time_min", "resolved", "session_id", "churned_30d",
]
FEATURES = [
    "n_interactions", "n_channels", "n_escalations", "n_cancellations", "pct_negative", "pct_resolved",
    "avg_response_time", "max_response_time", "avg_sentiment_score", "span_days", "churned_30d",
    "escalation_rate", "interactions_per_day",
]
# Sentiment as a score for the customer mean, and as a sequence code.
SENTIMENT_SCORE = {"positive": 1.0, "neutral": 0.0, "negative": -1.0}
SENTIMENT_CODE = {"negative": 0.0, "neutral": 0.5, "positive": 1.0}


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_events").select(*EVENT_COLUMNS)


def customer_features(events: DataFrame) -> DataFrame:
    """Tabular churn features per customer from repaired events (duplicates included)."""
    span = F.floor(F.timestamp_diff("SECOND", F.min("ts"), F.max("ts")) / 86400)
    agg = events.groupBy("customer_id").agg(
        F.count("session_id").alias("n_interactions"),
        F.count_distinct("channel").alias("n_channels"),
        F.count_if(F.col("intent") == "escalation").alias("n_escalations"),
        F.count_if(F.col("intent") == "cancellation").alias("n_cancellations"),
        F.avg(F.coalesce((F.col("sentiment") == "negative").cast("double"), F.lit(0.0))).alias("pct_negative"),
        F.avg(F.col("resolved").cast("double")).alias("pct_resolved"),
        F.avg(F.col("response_time_min").cast("double")).alias("avg_response_time"),
        F.max("response_time_min").cast("int").alias("max_response_time"),
        F.avg(map_values(F.col("sentiment"), SENTIMENT_SCORE, 0.0)).alias("avg_sentiment_score"),
        span.cast("bigint").alias("span_days"),
        F.min_by("churned_30d", F.struct("ts", "event_id")).cast("int").alias("churned_30d"),
    )
    return agg.select(
        "customer_id",
        *[F.col(c).cast("bigint").alias(c) for c in ["n_interactions", "n_channels", "n_escalations", "n_cancellations"]],
        "pct_negative", "pct_resolved", "avg_response_time", "max_response_time", "avg_sentiment_score",
        "span_days", "churned_30d",
        F.try_divide(F.col("n_escalations").cast("double"), F.col("n_interactions")).alias("escalation_rate"),
        (F.col("n_interactions") / (F.col("span_days") + 1)).alias("interactions_per_day"),
    )


def correlations(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Pearson correlation of every column pair (rows where both are present; null on zero
    variance) in one aggregation, with each feature's rank by |r| against ``label``."""
    cols = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    packed = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.nanvl(F.corr(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(None).cast("double")).alias("r"))
        for a, b in pairs
    ]
    long = df.agg(F.array(*packed).alias("p")).select(F.inline("p"))
    has_label = (F.col("col_a") == label) | (F.col("col_b") == label)
    other = F.when(F.col("col_a") == label, F.col("col_b")).otherwise(F.col("col_a"))
    w = Window.partitionBy(has_label).orderBy(F.abs("r").desc_nulls_last(), other)
    return long.withColumn("label_rank", F.when(has_label, F.row_number().over(w)).cast("int"))


def _first_appearance_codes(events: DataFrame, col: str, order: list[str]) -> DataFrame:
    first = events.groupBy(col).agg(F.min(F.struct(*order)).alias("_first"))
    w = Window.orderBy("_first")
    return first.select(col, (F.row_number().over(w) - 1).alias(f"_{col}_i"), F.count(F.lit(1)).over(Window.partitionBy()).alias(f"_{col}_n"))


def recent_sequences(events: DataFrame, max_len: int = 10) -> DataFrame:
    """The last ``max_len`` events per customer as [intent, sentiment, channel, resolved,
    response] steps, oldest first, zero-padded in front. Intent and channel are coded by
    order of first appearance over (customer_id, ts, event_id). The vocabulary tables hold
    one row per distinct category."""
    order = ["customer_id", "ts", "event_id"]
    intents = _first_appearance_codes(events, "intent", order)
    channels = _first_appearance_codes(events, "channel", order)
    e = events.join(intents, "intent", "left").join(channels, "channel", "left")
    intent_code = (F.col("_intent_i") + 1) / F.col("_intent_n")
    channel_code = F.col("_channel_i") / F.greatest(F.col("_channel_n") - 1, F.lit(1))
    hours = F.col("response_time_min") / 60.0
    response = F.when(hours > 1, 1.0).otherwise(hours)  # stays null where the response time is
    step = F.array(
        intent_code.cast("double"),
        map_values(F.col("sentiment"), SENTIMENT_CODE, 0.5).cast("double"),
        channel_code.cast("double"),
        F.col("resolved").cast("double"),
        response.cast("double"),
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("ts").desc(), F.col("event_id").desc())
    recent = e.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= max_len)
    per = recent.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("ts"), F.col("event_id"), F.col("_k"), step.alias("step")))).alias("_s"),
        F.count(F.lit(1)).alias("n_events"),
        F.min_by("churned_30d", F.struct("ts", "event_id")).alias("churned_30d"),
    )
    pad = F.array_repeat(F.array(*[F.lit(0.0)] * 5), F.lit(max_len) - F.col("n_events").cast("int"))
    return per.select(
        "customer_id",
        F.concat(pad, F.transform("_s", lambda x: x["step"])).alias("sequence"),
        F.col("n_events").cast("int"),
        F.col("churned_30d").cast("int"),
    )


def category_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Value counts (null included) of each column, ranked by count with ties by value and
    null last, with a top-10 flag and the column's number of distinct non-null values."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    distinct = F.count("value").over(Window.partitionBy("column_name"))
    return ranked.select(
        "column_name", "value", F.col("count").cast("bigint"), "rank", (F.col("rank") <= 10).alias("top10"),
        distinct.cast("bigint").alias("n_distinct"),
    )


def chat_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts, top ten and distinct counts of intent, sentiment and channel."""
    return category_profile(raw_events(spark, data_dir), ["intent", "sentiment", "channel"])


def chat_timestamp_sample(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """``n`` raw rows (event_id, timestamp) drawn without replacement, to see which layouts and
    defects the repair meets. The draw depends on the seed and the rows' values alone; copies of
    a row are told apart by their number."""
    rows = read_table(spark, data_dir, "chat_events").select("event_id", "timestamp")
    counted = rows.groupBy("event_id", "timestamp").count()
    single = counted.select("event_id", "timestamp", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    return single.orderBy(F.xxhash64(F.lit(seed), "event_id", "timestamp", "copy"), "event_id", "timestamp").limit(n).drop("copy")
