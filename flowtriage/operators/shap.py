"""Exact path-dependent TreeSHAP, vectorised over batches of rows.

For one tree and feature set S, v(S) is the leaf value reached when splits
on features in S follow the row and other splits take both children
weighted by child cover / node cover.  Written per leaf, v(S) is the leaf
value times a product over the features on the leaf's path: for feature j,
``o_j`` (1 when the row meets all of the path's conditions on j, else 0) if
j is in S, else ``z_j`` (the product of the cover fractions of j's splits).
The Shapley value of a product game has a closed form, so each leaf adds

    value * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt

to each feature i on its path (Lundberg et al., 2018; Mitchell et al.,
2022).  The integrand is a polynomial of degree d - 1 for d path features,
so Gauss-Legendre quadrature with ceil(d / 2) points is exact.  Features on
no path get 0.  The base value is the cover-weighted mean leaf.

It runs in ``mapInPandas`` on batches, with the model's leaf tables broadcast once.
Attributions of a sum of trees are sums of their attributions, so a model too
large to broadcast is explained in groups of trees.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from flowtriage.operators.trees import GroupedEnsemble, TreeEnsemble, _is_leaf, _missing, sum_over_groups

# Cap on the intermediate array (rows x leaves x path length x points).
MAX_CELLS = 4_000_000


def leaf_tables(model: TreeEnsemble) -> dict[int, dict]:
    """Per class: padded leaf arrays ``feat, z, lo, hi`` (leaves x path
    features), ``value`` and the class base value."""
    owner = model.tree_class()
    per_class: dict[int, list] = {c: [] for c in range(model.n_classes)}
    base = np.zeros(model.n_classes)
    for tree_id, tree in model.trees().items():
        cls = owner[tree_id]
        stack = [(0, {}, frozenset())]
        while stack:
            node_id, path, seen = stack.pop()
            if _missing(node_id) or int(node_id) not in tree or int(node_id) in seen:
                continue
            node_id = int(node_id)
            rec = tree[node_id]
            if _is_leaf(rec):
                value = 0.0 if _missing(rec["value"]) else float(rec["value"])
                z_all = float(np.prod([p[0] for p in path.values()])) if path else 1.0
                base[cls] += value * z_all
                per_class[cls].append((value, path))
                continue
            f = int(rec["feature_idx"])
            thr = np.nan if _missing(rec["threshold"]) else float(rec["threshold"])
            cover = float(rec["cover"])
            for child, is_left in ((rec["left"], True), (rec["right"], False)):
                if _missing(child) or int(child) not in tree:
                    continue
                child = int(child)
                ccover = float(tree[child]["cover"])
                frac = ccover / cover if cover > 0 else 0.0
                z, lo, hi = path.get(f, (1.0, -np.inf, np.inf))
                if np.isnan(thr):
                    # An unknown comparison sends every row right.
                    lo, hi = (np.inf, -np.inf) if is_left else (lo, hi)
                elif is_left:
                    hi = min(hi, thr)
                else:
                    lo = max(lo, thr)
                new = dict(path)
                new[f] = (z * frac, lo, hi)
                stack.append((child, new, seen | {node_id}))
    out = {}
    for cls, leaves in per_class.items():
        depth = max([len(p) for _, p in leaves] + [1])
        n = len(leaves)
        feat = np.full((n, depth), -1, dtype=np.int64)
        z = np.ones((n, depth))
        lo = np.full((n, depth), -np.inf)
        hi = np.full((n, depth), np.inf)
        value = np.zeros(n)
        for i, (v, path) in enumerate(leaves):
            value[i] = v
            for d, (f, (zz, l, h)) in enumerate(sorted(path.items())):
                feat[i, d], z[i, d], lo[i, d], hi[i, d] = f, zz, l, h
        points = max(1, (depth + 1) // 2)
        t, w = np.polynomial.legendre.leggauss(points)
        out[cls] = {"feat": feat, "z": z, "lo": lo, "hi": hi, "value": value,
                    "base": float(base[cls]), "t": (t + 1) / 2, "w": w / 2}
    return out


def shap_for_class(tab: dict, x: np.ndarray, n_features: int) -> np.ndarray:
    """Attributions (rows x features) of the rows ``x`` for one class."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    leaves, depth = tab["feat"].shape
    points = len(tab["t"])
    step = max(1, MAX_CELLS // max(1, n * depth * points))
    for s in range(0, leaves, step):
        feat = tab["feat"][s:s + step]
        pad = feat < 0
        vals = x[:, np.where(pad, 0, feat)]
        inside = (vals > tab["lo"][s:s + step]) & (vals <= tab["hi"][s:s + step])
        o = np.where(pad, 1.0, inside.astype(np.float64))
        z = tab["z"][s:s + step]
        fac = z[None, :, :, None] + tab["t"][None, None, None, :] * (o[..., None] - z[None, :, :, None])
        ones = np.ones_like(fac[:, :, :1, :])
        before = np.cumprod(np.concatenate([ones, fac[:, :, :-1, :]], axis=2), axis=2)
        after = np.cumprod(np.concatenate([ones, fac[:, :, :0:-1, :]], axis=2), axis=2)[:, :, ::-1, :]
        integral = (before * after * tab["w"][None, None, None, :]).sum(axis=3)
        contrib = tab["value"][s:s + step][None, :, None] * (o - z[None]) * integral
        contrib = np.where(pad[None], 0.0, contrib)
        onehot = np.zeros((feat.size, n_features))
        flat = feat.reshape(-1)
        onehot[np.arange(flat.size)[flat >= 0], flat[flat >= 0]] = 1.0
        phi += contrib.reshape(n, -1) @ onehot
    return phi


def explain(model: TreeEnsemble | GroupedEnsemble, df: DataFrame, class_col: str = "__class_idx",
            keep: list[str] | None = None) -> DataFrame:
    """Add ``base_value`` and ``shap_values`` (feature order) for the class in
    ``class_col`` of each row; the feature columns are the model's names."""
    names = list(model.feature_names)
    keep = keep or [c for c in df.columns if c not in names]
    if not isinstance(model, GroupedEnsemble):
        return _explain(model, df, class_col, keep)
    packed = df.select(*keep, F.col(class_col).alias("__explained"),
                       F.array(*[F.col(f"`{n}`").cast("double") for n in names]).alias("__features"))

    def add(group: TreeEnsemble, rows: DataFrame) -> DataFrame:
        values = rows.select("*", *[F.col("__features")[i].alias(n) for i, n in enumerate(names)])
        return _explain(group, values, "__explained", rows.columns)

    return sum_over_groups(model, packed, add, ["base_value", "shap_values"]).select(*keep, "base_value", "shap_values")


def _explain(model: TreeEnsemble, df: DataFrame, class_col: str, keep: list[str]) -> DataFrame:
    spark = df.sparkSession
    tables = spark.sparkContext.broadcast(leaf_tables(model))
    names = list(model.feature_names)
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField("base_value", T.DoubleType()),
        T.StructField("shap_values", T.ArrayType(T.DoubleType()))])
    inputs = df.select(*keep, *[F.col(f"`{n}`").cast("double").alias(n) for n in names]) \
        if class_col in keep else df.select(*keep, class_col, *[F.col(f"`{n}`").cast("double").alias(n)
                                                                 for n in names])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tabs = tables.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)
            cls = pdf[class_col].to_numpy()
            phi = np.zeros((len(pdf), len(names)))
            base = np.full(len(pdf), np.nan)
            for c in np.unique(cls[~pd.isna(cls)]).astype(int):
                rows = np.where(cls == c)[0]
                phi[rows] = shap_for_class(tabs[c], x[rows], len(names))
                base[rows] = tabs[c]["base"]
            out = pdf[keep].copy()
            out["base_value"] = base
            out["shap_values"] = list(phi)
            yield out

    return inputs.mapInPandas(run, schema)
