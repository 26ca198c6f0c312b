import numpy as np

from kestrel.plans.scans import CLASSES
from kestrel.plans.scans.calibration import calibration_losses, fit_temperatures, scan_calibrated_triage, scored_scans


def mean_loss(logs, true, temperature):
    powers = logs / temperature
    return float(np.mean(np.log(np.exp(powers).sum(axis=1)) - powers[np.arange(len(true)), true]))


def test_temperature_has_the_least_loss(spark, small_dir):
    scored = scored_scans(spark, small_dir)
    rows = scan_calibrated_triage(spark, small_dir).toPandas()
    found = rows.groupby("model")["temperature"].first()
    losses = calibration_losses(scored).toPandas().set_index("model")
    assert len(rows) == scored.count() and len(found) == 2
    for model, part in scored.where("true_label is not null").toPandas().groupby("model"):
        logs, true = np.log(np.stack(part["probs"]) + 1e-9), part["true_label"].map(CLASSES.index).to_numpy()
        grid = np.exp(np.linspace(np.log(0.05), np.log(20), 3001))
        best = grid[np.argmin([mean_loss(logs, true, t) for t in grid])]
        assert abs(np.log(found[model] / best)) < 0.0021
        for factor in (0.999, 1.001):
            assert mean_loss(logs, true, found[model]) <= mean_loss(logs, true, found[model] * factor)
        assert np.isclose(losses.loc[model, "loss_before"], mean_loss(logs, true, 1.0))
        assert np.isclose(losses.loc[model, "loss_after"], mean_loss(logs, true, found[model]))
    assert (rows.loc[rows["predicted_label"] == "malignant", "tier"] == "review").all()
    automatic = (rows["predicted_label"] != "malignant") & (rows["confidence"] >= 0.85)
    assert ((rows["tier"] == "automatic") == automatic).all()


def test_equal_probabilities_keep_temperature_one(spark):
    rows = [("even", [0.2] * 5, "normal"), ("even", [0.2] * 5, "benign"), ("sure", [1.0, 0.0, 0.0, 0.0, 0.0], "normal")]
    found = dict(fit_temperatures(spark.createDataFrame(rows, "model string, probs array<double>, true_label string")).collect())
    assert found["even"] == 1.0 and abs(found["sure"] - 0.05) < 1e-5
