import numpy as np
import pytest

from kestrel.plans import digits, posts, scans, tables
from kestrel.plans.statements import statement
from tests.oracle import assert_same

SCAN_QUERIES = [
    "scan_triage",
    "scan_false_negative_risk",
    "scan_confusion_matrix",
    "scan_classification_report",
    "scan_subgroup_profile",
    "scan_class_recall_compare",
    "scan_loss_metrics",
]
POST_QUERIES = ["post_class_distribution", "post_top_categories"]


@pytest.mark.parametrize("name", POST_QUERIES)
def test_post_matches_statement(spark, sf_dir, name):
    assert_same(getattr(posts, name)(spark, sf_dir), statement(name), sf_dir, tol=1e-6)


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_duplicate_counts_match_statement(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same(tables.table_duplicate_counts(spark, d), statement("table_duplicate_counts"), d)


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_digit_scale_matches_statement(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same(digits.digit_pixel_scale(spark, d), statement("digit_pixel_scale"), d, tol=1e-6)


def test_balanced_sample_quotas(spark, sf_dir):
    out = scans.scan_balanced_sample(spark, sf_dir).toPandas()
    images = spark.read.parquet(f"{sf_dir}/scan_images.parquet").toPandas()
    lab = images[images["label"].notna()]
    n = len(lab)
    assert len(out) == n and sorted(out["draw_id"]) == list(range(1, n + 1))
    for j, c in enumerate(scans.CLASSES):
        quota = n // 5 + (1 if j < n % 5 else 0)
        assert (out["label"] == c).sum() == quota
    merged = out.merge(lab[["image_id", "label"]], on="image_id", suffixes=("", "_img"))
    assert len(merged) == n and (merged["label"] == merged["label_img"]).all()
    again = scans.scan_balanced_sample(spark, sf_dir).toPandas()
    assert out.sort_values("draw_id").reset_index(drop=True).equals(again.sort_values("draw_id").reset_index(drop=True))
