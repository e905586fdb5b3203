import itertools
import math

import numpy as np
import pandas as pd
import pytest

from flowtriage.operators import shap, trees


def _hand_model():
    # The three-feature tree of the fixture notes, once per class with other leaves.
    rows = []
    for cls, scale in ((0, 1.0), (1, -0.5)):
        spec = [(0, 0, 10.0, 1, 2, 100.0, None), (1, 1, 5.0, 3, 4, 60.0, None),
                (2, 2, 2.0, 5, 6, 40.0, None), (3, None, None, None, None, 40.0, 1.0),
                (4, None, None, None, None, 20.0, 3.0), (5, None, None, None, None, 10.0, 5.0),
                (6, None, None, None, None, 30.0, 9.0)]
        for node, f, thr, l, r, cover, v in spec:
            rows.append(dict(class_idx=cls, class_name=f"c{cls}", tree_id=cls, node_id=node,
                             feature_idx=f, threshold=thr, left=l, right=r, cover=cover,
                             value=None if v is None else v * scale))
    return trees.TreeEnsemble.from_nodes("t", ["a", "b", "c"], pd.DataFrame(rows))


def _brute_force(model, x, cls):
    """Shapley values by enumerating feature subsets of the cover-weighted game."""
    owner = model.tree_class()
    tr = model.trees()
    n = len(model.feature_names)

    def value(tree, node, s):
        rec = tree[node]
        if trees._is_leaf(rec):
            return rec["value"]
        f = int(rec["feature_idx"])
        l, r = int(rec["left"]), int(rec["right"])
        if f in s:
            return value(tree, l if x[f] <= rec["threshold"] else r, s)
        c = rec["cover"]
        return (tr_cover(tree, l) * value(tree, l, s) + tr_cover(tree, r) * value(tree, r, s)) / c

    def tr_cover(tree, node):
        return tree[node]["cover"]

    def v(s):
        return sum(value(t, 0, s) for tid, t in tr.items() if owner[tid] == cls)

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(n):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += w * (v(set(sub) | {i}) - v(set(sub)))
    return phi, v(set())


def test_fixture_tree_values():
    model = _hand_model()
    tabs = shap.leaf_tables(model)
    assert tabs[0]["base"] == pytest.approx(4.2)
    x = np.array([[0, 0, 0], [20, 9, 3], [10, 6, 2]], dtype=float)
    phi = shap.shap_for_class(tabs[0], x, 3)
    np.testing.assert_allclose(phi[0], [-2.066667, -0.533333, -0.6], atol=1e-6)
    np.testing.assert_allclose(phi[1], [3.7, 0.4, 0.7], atol=1e-6)
    np.testing.assert_allclose(phi[2], [-1.666667, 1.066667, -0.6], atol=1e-6)


def test_matches_brute_force_on_random_trees():
    rng = np.random.default_rng(7)
    rows = []
    node_counter = 0
    for tree_id in range(3):
        # A random full tree of depth 3 over 4 features, with repeated features.
        nodes = {}
        def build(node, depth):
            nonlocal nodes
            if depth == 3:
                nodes[node] = dict(feature_idx=None, threshold=None, left=None, right=None,
                                   value=float(rng.normal()))
                return
            nodes[node] = dict(feature_idx=int(rng.integers(0, 4)), threshold=float(rng.normal()),
                               left=2 * node + 1, right=2 * node + 2, value=None)
            build(2 * node + 1, depth + 1)
            build(2 * node + 2, depth + 1)
        build(0, 0)
        covers = {}
        def cover(node):
            rec = nodes[node]
            if rec["feature_idx"] is None:
                covers[node] = float(rng.integers(1, 20))
            else:
                covers[node] = cover(rec["left"]) + cover(rec["right"])
            return covers[node]
        cover(0)
        for node, rec in nodes.items():
            rows.append(dict(class_idx=0, class_name="c", tree_id=tree_id, node_id=node,
                             cover=covers[node], **rec))
    model = trees.TreeEnsemble.from_nodes("r", ["a", "b", "c", "d"], pd.DataFrame(rows))
    tabs = shap.leaf_tables(model)
    arr = model.arrays()
    for _ in range(5):
        x = rng.normal(size=4)
        want, base = _brute_force(model, x, 0)
        got = shap.shap_for_class(tabs[0], x[None, :], 4)[0]
        np.testing.assert_allclose(got, want, atol=1e-9)
        assert tabs[0]["base"] == pytest.approx(base)
        margin = trees.numpy_margins(arr, x[None, :])[0, 0]
        assert tabs[0]["base"] + got.sum() == pytest.approx(margin)
