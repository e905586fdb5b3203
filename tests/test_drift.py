import math

import pytest

from flowtriage.operators import drift
from flowtriage.plans import detection


def test_psi_basics():
    assert drift.psi([10, 10, 10], [5, 5, 5]) == pytest.approx(0.0)
    assert drift.psi([50, 50], [90, 10]) > 0.25
    assert math.isnan(drift.psi([0, 0], [1, 1]))


def test_shifted_feature_is_flagged(spark):
    # Made-up populations: feature a is shifted, feature b is not.
    ref = spark.createDataFrame([(float(i % 100), float(i % 50)) for i in range(2000)], "a double, b double")
    cur = spark.createDataFrame([(float(i % 100) + 60.0, float(i % 50)) for i in range(1000)],
                                "a double, b double")
    got = {r[0]: r for r in drift.feature_drift(ref, cur, ["a", "b"])}
    assert got["a"][4] == "major" and got["b"][4] == "stable"
    assert got["a"][2] == 2000 and got["a"][3] == 1000


def test_drift_job_covers_every_feature(spark, sf001):
    out = detection.feature_drift(spark, sf001).collect()
    model = detection.load_model(spark, sf001)
    assert [r.feature for r in out] == model.feature_names
    assert all(r.psi >= 0 for r in out if not math.isnan(r.psi))
