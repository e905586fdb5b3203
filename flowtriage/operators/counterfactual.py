"""The smallest change of one feature that would have made a request benign.

A tree ensemble only compares features with thresholds, so its prediction is the same
for all values of a feature between two neighbouring thresholds.  Each threat is scored once
for every such interval of every feature, the other features unchanged, and the nearest benign
interval on either side gives the answer.  A tree that does not ask for the feature is
walked once for all intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from flowtriage.functions.alerts import is_threat
from flowtriage.operators.trees import TreeEnsemble, numpy_margins, score_columns
from flowtriage.schema import BENIGN

# Margins held at once: rows x intervals x classes.
MAX_CELLS = 4_000_000


def thresholds(arrays: dict, feature: int) -> np.ndarray:
    """Sorted distinct thresholds that the model compares a feature with."""
    found = arrays["thr"][arrays["feat"] == feature]
    return np.unique(found[~np.isnan(found)])


def trees_of(arrays: dict) -> list[dict]:
    """The model's trees one by one, each with the set of features that it asks for."""
    out = []
    for root, owner in zip(arrays["roots"], arrays["root_class"]):
        seen, todo = set(), [root]
        while todo:
            node = todo.pop()
            if node >= 0 and node not in seen:
                seen.add(node)
                todo += [arrays["left"][node], arrays["right"][node]]
        out.append({"arrays": {**arrays, "roots": np.array([root]), "root_class": np.array([0]), "n_classes": 1},
                    "class": owner, "features": set(arrays["feat"][list(seen)])})
    return out


def benign_intervals(trees: list[dict], n_classes: int, benign: int, x: np.ndarray, feature: int,
                     cuts: np.ndarray) -> np.ndarray:
    """For each row and each interval of the feature, whether the prediction is benign.

    Interval ``i`` ends at ``cuts[i]``, which belongs to it; the last one has no end.
    Trees are summed in the order in which requests are scored, so equal margins stay equal.
    """
    ends = np.append(cuts, np.inf)
    changed = np.repeat(x, len(ends), axis=0)
    changed[:, feature] = np.tile(ends, len(x))
    margins = np.zeros((len(changed), n_classes))
    for tree in trees:
        margins[:, tree["class"]] += (
            numpy_margins(tree["arrays"], changed)[:, 0] if feature in tree["features"]
            else np.repeat(numpy_margins(tree["arrays"], x)[:, 0], len(ends)))
    return (margins.argmax(axis=1) == benign).reshape(len(x), len(ends))


def nearest_benign(values: np.ndarray, cuts: np.ndarray, benign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest benign value below each value, and lower limit of the benign values above it; NaN if none."""
    place = np.arange(benign.shape[1])
    own = np.searchsorted(cuts, values)[:, None]
    below = np.where(benign & (place < own), place, -1).max(axis=1)
    above = np.where(benign & (place > own), place, len(place)).min(axis=1)
    padded = np.append(cuts, np.nan)
    return padded[below], padded[np.where(above == len(place), 0, above) - 1]


def counterfactuals(model: TreeEnsemble, aligned: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per threat and feature that could make it benign on its own.

    ``aligned`` has ``key`` and one column per model feature.  Returns ``key, feature, prediction,
    value, direction, bound``: ``down`` means that ``bound`` is the largest benign value below ``value``,
    ``up`` that all values just above ``bound`` are benign.  The nearer one is given, ``down`` if both
    are as near.  Benign requests give no rows, nor do models without a benign class.
    The model must be small enough to be broadcast.
    """
    if not isinstance(model, TreeEnsemble):
        raise ValueError("counterfactuals need a model that can be broadcast as a whole")
    names = list(model.feature_names)
    kind = aligned.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, feature string, prediction string, value double, direction string, bound double"
    threats = score_columns(model, aligned).where(is_threat(F.col("prediction"))).select(key, "prediction", *names)
    if BENIGN not in model.class_names:
        return aligned.sparkSession.createDataFrame([], schema)
    benign = model.class_names.index(BENIGN)
    shared = aligned.sparkSession.sparkContext.broadcast(model.arrays())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays = shared.value
        trees = trees_of(arrays)
        for batch in batches:
            for feature, name in enumerate(names):
                cuts = thresholds(arrays, feature)
                step = max(1, MAX_CELLS // ((len(cuts) + 1) * max(arrays["n_classes"], len(names))))
                for start in range(0, len(batch) if len(cuts) else 0, step):
                    rows = batch.iloc[start:start + step]
                    x = rows[names].to_numpy(np.float64)
                    value = x[:, feature]
                    down, up = nearest_benign(value, cuts, benign_intervals(
                        trees, arrays["n_classes"], benign, x, feature, cuts))
                    falls = ~np.isnan(down) & ~(up - value < value - down)
                    out = pd.DataFrame({key: rows[key].to_numpy(), "feature": name, "prediction": rows["prediction"].to_numpy(),
                                        "value": value, "direction": np.where(falls, "down", "up"),
                                        "bound": np.where(falls, down, up)})
                    yield out[~np.isnan(out["bound"])]

    return threats.mapInPandas(search, schema)
