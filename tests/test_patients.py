import numpy as np
import pytest

from kestrel.plans import patients
from kestrel.plans.statements import statement
from tests.oracle import assert_same


@pytest.mark.parametrize("name", [ "readmission_class_balance"])
def test_matches_statement(spark, sf_dir, name):
    assert_same(getattr(patients, name)(spark, sf_dir), statement(name), sf_dir)


def test_oversample_rule_on_tiny_input(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(100)], "id int, readmitted_30d int")
    out = patients.oversample(df)
    assert out.where("readmitted_30d = 1").count() == 90
    df2 = spark.createDataFrame([(i, 1 if i < 90 else 0) for i in range(100)], "id int, readmitted_30d int")
    assert patients.oversample(df2).where("readmitted_30d = 1").count() == 180


def test_split_ignores_other_class(spark):
    from kestrel.plans.patients import stratified_split

    rows = [(f"p{i}", i % 2) for i in range(200)]
    more = rows + [(f"q{i}", 0) for i in range(50)]
    a = stratified_split(spark.createDataFrame(rows, "pid string, y int"), "y").where("y = 1").toPandas()
    b = stratified_split(spark.createDataFrame(more, "pid string, y int"), "y").where("y = 1").toPandas()
    assert a.sort_values("pid").reset_index(drop=True).equals(b.sort_values("pid").reset_index(drop=True))


def _numpy_network(clean):
    w = patients.standin_weights()
    x = clean[patients.FEATURES].astype(float).to_numpy()
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    x = (x - x.mean(axis=0)) / sd
    h1 = np.maximum(0, x @ np.array(w["w1"]).T + np.array(w["b1"]))
    h2 = np.maximum(0, h1 @ np.array(w["w2"]).T + np.array(w["b2"]))
    z = np.clip(h2 @ np.array(w["w3"]) + w["b3"], -500, 500)
    return h2, 1 / (1 + np.exp(-z))
