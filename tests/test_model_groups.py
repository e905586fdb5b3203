"""Models that are too large to broadcast at once give the same results in groups of trees."""

import numpy as np
import pytest

from flowtriage.operators import trees
from flowtriage.plans import detection
from flowtriage.sources.tables import read_table


@pytest.fixture(scope="module")
def models(spark, sf001):
    tables = read_table(spark, sf001, "tree_nodes"), read_table(spark, sf001, "model_features")
    return trees.load_ensemble(*tables), trees.load_ensemble(*tables, max_nodes=60)


def test_trees_stay_whole_and_groups_small(models):
    whole, grouped = models
    assert isinstance(grouped, trees.GroupedEnsemble) and grouped.n_groups > 2
    sizes = [(len(g.nodes), g.nodes.tree_id.nunique()) for g in grouped.groups()]
    assert sum(n for n, _ in sizes) == len(whole.nodes) and all(n <= 60 or t == 1 for n, t in sizes)
    assert sum(t for _, t in sizes) == whole.nodes.tree_id.nunique()
    assert grouped.class_names == whole.class_names


def test_groups_score_and_explain_alike(spark, sf001, models):
    parsed = detection.parsed_requests(spark, sf001)
    one, many = ({r.request_id: r for r in detection.explain_requests(m, parsed).collect()} for m in models)
    assert one.keys() == many.keys() and any(r.prediction is None for r in one.values())
    for key, row in one.items():
        other = many[key]
        assert (row.prediction, row.source_ip) == (other.prediction, other.source_ip)
        if row.prediction is not None:
            assert row.confidence == pytest.approx(other.confidence)
            assert np.allclose([row.base_value, *row.shap_values], [other.base_value, *other.shap_values])
