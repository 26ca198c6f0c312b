import pytest

from kestrel.plans import scoring
from kestrel.plans.statements import statement
from tests.oracle import assert_same

QUERIES = [
    "binary_metrics_by_model",
    "roc_curve_points",
    "pr_curve_points",
    "constant_baseline_metrics",
    "model_leaderboard",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_statement(spark, sf_dir, name):
    assert_same(getattr(scoring, name)(spark, sf_dir), statement(name), sf_dir)


@pytest.mark.parametrize("name", ["binary_metrics_by_model", "roc_curve_points"])
def test_matches_statement_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(scoring, name)(spark, odd_dir), statement(name), odd_dir)


def test_threshold_grid_is_exact_two_place():
    from kestrel.operators.metrics import two_place_grid

    grid = two_place_grid()
    assert len(grid) == 91 and grid[0] == 0.05 and grid[-1] == 0.95
    assert all(repr(t) == repr(round(t, 2)) for t in grid)


def test_auc_ties_count_half(spark):
    from kestrel.operators.metrics import binary_metrics

    df = spark.createDataFrame(
        [("g", 1, 0.5), ("g", 0, 0.5), ("g", 1, 0.9), ("g", 0, 0.1), ("g", 0, None)],
        "grp string, label int, score double",
    )
    row = binary_metrics(df, ["grp"]).first()
    # pairs: (0.5 vs 0.5)=0.5, (0.5 vs 0.1)=1, (0.9 vs 0.5)=1, (0.9 vs 0.1)=1 -> 3.5/4
    assert row["n"] == 4 and abs(row["auc"] - 0.875) < 1e-12
    assert row["tp"] == 2 and row["fp"] == 1 and row["fn"] == 0 and row["tn"] == 1
