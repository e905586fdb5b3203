import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowtriage.operators import counterfactual, trees


def brute_force(spark, model, aligned):
    """Score every threat with the feature at, and just above, each threshold of the model."""
    names = model.feature_names
    rows = trees.score_columns(model, aligned).where("prediction <> 'BENIGN'").toPandas()
    cuts = {f: sorted(set(model.nodes.loc[model.nodes["feature_idx"] == i, "threshold"].dropna())) for i, f in enumerate(names)}
    trials = []
    for n, row in enumerate(rows[names].to_numpy(float)):
        for i, f in enumerate(names):
            for cut in cuts[f]:
                for value, above in ((cut, False), (np.nextafter(cut, np.inf), True)):
                    changed = row.copy()
                    changed[i] = value
                    trials.append((n, f, cut, above, *changed))
    table = pd.DataFrame(trials, columns=["n", "f", "cut", "above", *names])
    benign = trees.score_columns(model, spark.createDataFrame(table)).where("prediction = 'BENIGN'").select("n", "f", "cut", "above")
    found = {}
    for n, f, cut, above in benign.collect():
        value = rows[f][n]
        if not above and cut < value:
            found.setdefault((n, f), []).append((value - cut, "down", cut))
        if above and cut >= value:
            found.setdefault((n, f), []).append((cut - value, "up", cut))
    return {(rows["request_id"][n], f): (rows["prediction"][n], rows[f][n], *min(best)[1:]) for (n, f), best in found.items()}


def test_direction_and_ties(spark):
    leaf = lambda node, value: (node, None, None, None, None, value)
    # Benign up to 1 and above 3; a second feature never matters.
    nodes = [(0, 0, 1.0, 1, 2, None), leaf(1, 1.0), (2, 0, 3.0, 3, 4, None), leaf(3, -1.0), leaf(4, 1.0)]
    table = pd.DataFrame([(0, "BENIGN", 0, *n[:5], 1.0, n[5]) for n in nodes] + [(1, "Bot", 1, *leaf(0, 0.0)[:5], 1.0, 0.0)],
                         columns=trees.NODE_COLUMNS)
    model = trees.TreeEnsemble.from_nodes("t", ["a", "b"], table)
    aligned = spark.createDataFrame([(1, 2.0, 0.0), (2, 2.5, 0.0), (3, 3.0, 0.0), (4, 1.5, 0.0), (5, 0.0, 0.0), (6, 3.5, 0.0)],
                                    "request_id long, a double, b double")
    got = {r.request_id: (r.feature, r.prediction, r.value, r.direction, r.bound)
           for r in counterfactual.counterfactuals(model, aligned).collect()}
    assert got == {1: ("a", "Bot", 2.0, "down", 1.0), 2: ("a", "Bot", 2.5, "up", 3.0), 3: ("a", "Bot", 3.0, "up", 3.0),
                   4: ("a", "Bot", 1.5, "down", 1.0)}
    assert counterfactual.counterfactuals(model, aligned.where(F.lit(False))).collect() == []
