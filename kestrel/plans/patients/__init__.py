"""Hospital admission records: audit, cleaning, class balance, splits and network scoring.

Cleaning rules, in order: drop exact duplicates; read bmi text as a plain decimal; null
values outside the plausible ranges; fill numeric gaps with exact medians and category
gaps with the most frequent value; encode gender as 0/1/-1; keep rows whose label is 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import coerce_decimal, encode_gender, outside, relu, sigmoid
from kestrel.operators.ranking import bucketed_rank, hash_bucket, seeded_hash
from kestrel.sources.tables import read_table

# Plausible value ranges; values strictly outside become null.
RANGES = {"age": (0.0, 120.0), "bmi": (10.0, 60.0), "length_of_stay_days": (0.0, 60.0)}
MEDIAN_COLUMNS = ["age", "bmi", "length_of_stay_days", "hba1c"]
MODE_COLUMNS = ["department", "insurance_type"]
LABEL = "readmitted_30d"
COLUMNS = [
    "patient_id",
    "admission_date",
    "department",
    "insurance_type",
    "age",
    "gender",
    "bmi",
    "length_of_stay_days",
    "num_prev_admissions",
    "hba1c",
    "readmitted_30d",
]
NUMERIC_COLUMNS = ["age", "bmi", "length_of_stay_days", "num_prev_admissions", "hba1c", "readmitted_30d"]
FEATURES = ["age", "bmi", "length_of_stay_days", "num_prev_admissions", "hba1c", "gender"]


def raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_admissions").select(*COLUMNS)


def with_numeric_bmi(df: DataFrame) -> DataFrame:
    return df.withColumn("bmi", coerce_decimal(F.col("bmi")))


def _stack(rows: list[tuple[str, str, str, Column]]) -> list[Column]:
    return [F.struct(F.lit(a).alias("check"), F.lit(b).alias("column"), F.lit(c).alias("item"), v.cast("double").alias("value")) for a, b, c, v in rows]


def readmission_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix per department and overall, over rows with a valid 0/1 label."""
    df = raw_admissions(spark, data_dir).where(F.col(LABEL).isin(0, 1))
    agg = df.rollup("department").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("positives"), F.grouping_id().alias("_g")
    )
    neg = F.col("n") - F.col("positives")
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("department")).alias("department"),
        F.col("n").cast("bigint"),
        F.col("positives").cast("bigint"),
        (F.col("positives") / F.col("n")).alias("positive_rate"),
        F.when((F.col("positives") > 0) & (neg > 0), F.greatest(F.col("positives"), neg) / F.least(F.col("positives"), neg)).alias("imbalance"),
    )


def oversample(df: DataFrame, label: str = LABEL, repeated_class: int = 1) -> DataFrame:
    """Every row once with copy 0, plus ``copies`` more of each row of ``repeated_class``,
    where copies = max(1, floor(n_other / n_repeated) - 1) (0 when the class is empty)."""
    counts = df.agg(
        F.count_if(F.col(label) == repeated_class).alias("n1"), F.count_if(F.col(label) != repeated_class).alias("n0")
    ).first()
    n1, n0 = counts["n1"], counts["n0"]
    copies = 0 if n1 == 0 else max(1, n0 // n1 - 1)
    top = F.when(F.col(label) == repeated_class, F.lit(copies)).otherwise(F.lit(0))
    out = df.select("*", F.explode(F.sequence(F.lit(0), top)).alias("copy"))
    return out.withColumn("copy", F.col("copy").cast("int"))


def stratified_split(
    df: DataFrame, label: str, seed: int = 42, test_share: float = 0.2, validation_share: float = 0.1
) -> DataFrame:
    """Adds ``split``: per class with n rows, floor(test_share * n + 0.5) rows go to test;
    of the rest, floor(validation_share * rest + 0.5) to validation; the remainder to train.
    Rows are ordered by a seeded hash of their values, ranked exactly per class with the
    bucketed rank, so one class never lands in a single task."""
    h = seeded_hash(seed, *df.columns)
    ranked = bucketed_rank(
        df.withColumn("_h", h),
        [label],
        hash_bucket(F.col("_h")),
        [F.col("_h"), *[F.col(c) for c in df.columns]],
        rank_col="_rank",
        total_col="_n",
    )
    n = F.col("_n")
    n_test = F.floor(F.lit(test_share) * n + 0.5)
    rest = n - n_test
    n_val = F.floor(F.lit(validation_share) * rest + 0.5)
    split = F.when(F.col("_rank") <= n_test, "test").when(F.col("_rank") <= n_test + n_val, "validation").otherwise("train")
    return ranked.withColumn("split", split).drop("_h", "_rank", "_n")


def standin_weights() -> dict[str, list]:
    """Fixed stand-in weights of the 6-32-16-1 readmission network, given by formula."""
    w1 = [[((i + 2 * j) % 7 - 3) / 10 for i in range(6)] for j in range(32)]
    b1 = [0.01 * j for j in range(32)]
    w2 = [[((j + 3 * k) % 5 - 2) / 10 for j in range(32)] for k in range(16)]
    b2 = [0.0] * 16
    w3 = [((k % 4) - 1.5) / 4 for k in range(16)]
    return {"w1": w1, "b1": b1, "w2": w2, "b2": b2, "w3": w3, "b3": -0.1}


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / population deviation`` with statistics from ``fit_on`` (default: ``df``);
    a zero deviation counts as 1."""
    src = fit_on if fit_on is not None else df
    stats = src.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        sd = stats[f"s_{c}"]
        sd = 1.0 if not sd else sd
        out[f"x_{c}"] = (F.col(c).cast("double") - F.lit(stats[f"m_{c}"])) / F.lit(sd)
    return df.withColumns(out)


def mlp_layers(df: DataFrame, inputs: list[str], weights: dict) -> DataFrame:
    """Hidden layers ``h1_*`` (ReLU) and ``h2_*`` (ReLU) and the output ``score`` of a
    two-hidden-layer network, as JVM column expressions (no Python workers)."""
    x = [F.col(c) for c in inputs]

    def dense(inputs_: list[Column], w: list[list[float]], b: list[float]) -> list[Column]:
        outs = []
        for row, bias in zip(w, b):
            acc = F.lit(float(bias))
            for wi, xi in zip(row, inputs_):
                if wi != 0:
                    acc = acc + F.lit(float(wi)) * xi
            outs.append(relu(acc))
        return outs

    h1 = dense(x, weights["w1"], weights["b1"])
    df = df.select("*", *[h.alias(f"h1_{j}") for j, h in enumerate(h1)])
    h2 = dense([F.col(f"h1_{j}") for j in range(len(h1))], weights["w2"], weights["b2"])
    df = df.select("*", *[h.alias(f"h2_{k}") for k, h in enumerate(h2)])
    z = F.lit(float(weights["b3"]))
    for k, wk in enumerate(weights["w3"]):
        z = z + F.lit(float(wk)) * F.col(f"h2_{k}")
    return df.withColumn("score", sigmoid(z))
