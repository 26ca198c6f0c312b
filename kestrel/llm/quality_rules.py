"""Quality rules with a robust multivariate outlier test per language and source.

Each text is reduced to counts. Two fixed rules reject very short and very repetitive texts.
The others are judged by transformed statistics: the minimum-covariance-determinant estimate
of their group (the mean and covariance of the most concentrated three quarters) gives a
Mahalanobis distance, and far texts are rejected.

The estimate is found by concentration steps over all rows. A step bins the distances, sums
moments per bin next to the data, and keeps the nearest bins, so no group meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import SPACES, encode, window_hashes, word_hashes
from kestrel.session import materialize
from kestrel.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_punctuation")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE_SHARE = 0.75  # of a group's texts that the estimate is concentrated on
STEPS = 4
MIN_GROUP = 100  # smaller groups are judged with the other small ones of their language
SCALE_FLOOR = 0.04  # least standard deviation of a statistic, so that equal texts set no hair-thin bounds
MAX_DISTANCE = 36.0  # squared; about one in a million of five normal statistics lies beyond


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values named in COUNTS, over one whole text; all 0 for a null or empty one."""
    data = encode(text)
    hashes = word_hashes(data)
    size = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    chars = len(data) - int(size[128:192].sum()) - int(size[list(SPACES)].sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(hashes),
        chars,
        int(size[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        int(size[65:91].sum()),
        int(size[list(PUNCTUATION)].sum()),
    )


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words inside windows that occur at least twice in the text."""
    keys = window_hashes(hashes, window)
    if len(keys) < 2:
        return 0
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(window):
        covered[k : k + len(keys)] |= twice
    return int(covered.sum())


def count_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, COUNTS...) for each input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([text_counts(t) for t in batch["text"]], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pd.concat([batch[["doc_id", "lang", "source"]], pd.DataFrame(counts, columns=COUNTS, index=batch.index)], axis=1)

    kept = docs.select("doc_id", "lang", "source", "text")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[:3])
    return kept.mapInPandas(run, f"{types}, " + ", ".join(f"{c} long" for c in COUNTS))


def statistics() -> Column:
    """Transformed statistics. Square roots steady the variance of shares; the constants in
    the denominators draw short texts towards the middle."""
    chars = F.col("word_chars") + 100
    return F.array(
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_upper") / chars),
        F.sqrt(F.col("n_punctuation") / chars),
        F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 100)) / 4,
    )


DIMENSIONS = 5


def _chi_square_quantile(p_normal: float, k: int) -> float:
    """Wilson-Hilferty approximation, from the standard normal quantile."""
    return k * (1 - 2 / (9 * k) + p_normal * sqrt(2 / (9 * k))) ** 3


def _consistency(k: int = DIMENSIONS, normal_quantile: float = 0.6745) -> float:
    """Factor that makes the covariance of the core three quarters that of all normal rows."""
    bound = _chi_square_quantile(normal_quantile, k)
    z = ((bound / (k + 2)) ** (1 / 3) - (1 - 2 / (9 * (k + 2)))) / sqrt(2 / (9 * (k + 2)))
    return CORE_SHARE / (0.5 * (1 + erf(z / sqrt(2))))


def _estimate(bins: pd.DataFrame) -> pd.DataFrame:
    """Mean and inverse covariance of one group from the moments of its nearest bins."""
    bins = bins.sort_values("bin")
    counts = bins["n"].to_numpy(dtype=float)
    take = int(np.searchsorted(np.cumsum(counts), CORE_SHARE * counts.sum() - 1e-9)) + 1
    n = counts[:take].sum()
    mean = np.stack(bins["sums"].to_numpy()[:take]).sum(axis=0) / n
    cross = np.stack(bins["products"].to_numpy()[:take]).sum(axis=0).reshape(DIMENSIONS, DIMENSIONS)
    factor = _consistency() if take < len(bins) else 1.0
    covariance = factor * (cross / n - np.outer(mean, mean)) + np.eye(DIMENSIONS) * SCALE_FLOOR**2
    return pd.DataFrame({"of": [bins["grp"].iloc[0]], "mean": [mean], "inverse": [np.linalg.inv(covariance).ravel()]})


def _distance(x: str = "x", mean: str = "mean", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance."""
    d = [F.col(x)[i] - F.col(mean)[i] for i in range(DIMENSIONS)]
    terms = [F.col(inverse)[i * DIMENSIONS + j] * d[i] * d[j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)]
    return sum(terms[1:], terms[0])


def robust_distances(rows: DataFrame) -> DataFrame:
    """Adds ``distance`` to rows with a group key ``grp`` (not null) and statistics ``x``.

    The first core is the texts nearest to the group's medians; each step then takes the
    three quarters nearest to the last estimate. Groups differ in nothing but their key. What
    holds one row per group is written, so that Spark knows its size and can broadcast it
    rather than send a large group's rows to one task."""
    medians = rows.groupBy("grp").agg(*[F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(DIMENSIONS)]).transform(materialize, "medians")
    spread = np.eye(DIMENSIONS).ravel() / SCALE_FLOOR**2
    estimate = medians.select(
        F.col("grp").alias("of"), F.array(*[f"m{i}" for i in range(DIMENSIONS)]).alias("mean"), F.array(*map(F.lit, map(float, spread))).alias("inverse")
    )
    for _ in range(STEPS):
        near = rows.join(estimate, F.col("grp") == F.col("of")).withColumn("bin", F.floor(8 * F.log2(1 + _distance())).cast("int"))
        sums = near.groupBy("grp", "bin").agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(DIMENSIONS)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(DIMENSIONS) for j in range(DIMENSIONS)]).alias("products"),
        )
        estimate = (
            sums.groupBy("grp").applyInPandas(_estimate, "of string, mean array<double>, inverse array<double>").transform(materialize, "estimate")
        )
    return rows.join(estimate, F.col("grp") == F.col("of")).withColumn("distance", _distance()).drop("of", "mean", "inverse")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of (doc_id, text, lang, source); other columns are
    ignored.

    Returns doc_id, the counts, base_failed, distance (null where base_failed) and kept. The
    fixed rules fail texts under 50 words or with over half of their words in repeated
    windows, so null and empty texts fail. Null languages and sources are groups like others.
    Groups of under 100 texts are joined per language; a joined group that is still smaller
    is judged by its own estimate all the same, with the scale floor keeping it lenient."""
    counts = count_texts(docs).transform(materialize, "counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = counts.withColumn("base_failed", failed)
    passed = rows.where("not base_failed")
    sizes = passed.groupBy(F.col("lang").alias("l"), F.col("source").alias("s")).agg(F.count("*").alias("group_rows")).transform(materialize, "groups")
    name = {"ignoreNullFields": "false"}
    grouped = passed.join(sizes, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id",
        *COUNTS,
        "base_failed",
        statistics().alias("x"),
        F.when(F.col("group_rows") >= MIN_GROUP, F.to_json(F.struct("lang", "source"), name)).otherwise(F.to_json(F.struct("lang"), name)).alias("grp"),
    )
    judged = robust_distances(grouped).select("doc_id", *COUNTS, "base_failed", "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    rejected = rows.where("base_failed").select(
        "doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")
    )
    return judged.unionByName(rejected)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
