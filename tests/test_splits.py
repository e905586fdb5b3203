import collections
import os

import pytest
from flowtriage.plans import flows, splits
from flowtriage.schema import FLOW_COLUMNS
from tests.helpers import assert_same_rows, duck, normalise

CASES = [
    ("split_label_shares", splits.SPLIT_LABEL_SHARES_SQL),
    ("write_splits", splits.WRITE_SPLITS_SQL),
    ("encode_labels", splits.ENCODE_LABELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(splits, name)(spark, data_dir), sql, data_dir)


def _quotas(data_dir):
    return {r[0]: (r[2], r[3]) for r in duck(data_dir).execute(splits.SPLIT_LABEL_SHARES_SQL).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stratified_split_is_exact_and_complete(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = splits.stratified_split(spark, data_dir)
    counts = collections.Counter((r.label, r.split) for r in out.select("label", "split").collect())
    for label, (test, train) in _quotas(data_dir).items():
        assert counts[(label, "test")] == test
        assert counts[(label, "train")] == train
    clean = duck(data_dir).execute(flows.CLEAN_FLOWS_SQL).fetchall()
    assert normalise(clean) == normalise([tuple(r) for r in out.drop("split").collect()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balanced_sample(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = splits.balanced_sample(spark, data_dir)
    rows = out.collect()
    con = duck(data_dir)
    b, a = con.execute(f"SELECT count(*) FILTER (WHERE label = 'BENIGN'), "
                       f"count(*) FILTER (WHERE label <> 'BENIGN') FROM ({flows.CLEAN_FLOWS_SQL}) c"
                       ).fetchall()[0]
    n = min(a, b)
    assert sum(1 for r in rows if r.is_attack) == n
    assert sum(1 for r in rows if not r.is_attack) == n
    assert all(r.is_attack == (r.label != "BENIGN") for r in rows)
    clean = collections.Counter(normalise(con.execute(flows.CLEAN_FLOWS_SQL).fetchall()))
    drawn = collections.Counter(normalise([tuple(r)[:-1] for r in rows]))
    assert all(clean[k] >= v for k, v in drawn.items())


def test_engineer_flow_features(spark, sf001):
    out = splits.engineer_flow_features(spark, sf001)
    assert out.columns[-5:] == ["fwd_bwd_ratio", "fwd_bytes_ratio", "pkt_rate", "label", "split"]
    assert len(out.columns) == 23
    counts = collections.Counter((r.label, r.split) for r in out.select("label", "split").collect())
    for label, (test, train) in _quotas(sf001).items():
        assert counts[(label, "test")] == test and counts[(label, "train")] == train
    sql = ("SELECT " + ", ".join(c for c in FLOW_COLUMNS[7:25]) +
           ", total_fwd_packets::DOUBLE / (total_fwd_packets + total_backward_packets + 1e-9),"
           " total_length_of_fwd_packets::DOUBLE / (total_length_of_fwd_packets + total_length_of_bwd_packets + 1e-9),"
           " (total_fwd_packets + total_backward_packets)::DOUBLE / (flow_duration + 1e-9), label"
           f" FROM ({flows.CLEAN_FLOWS_SQL}) c")
    assert normalise(duck(sf001).execute(sql).fetchall()) == normalise(
        [tuple(r) for r in out.drop("split").collect()])
    train = splits.read_splits(spark, sf001)
    assert set(r.split for r in train.select("split").distinct().collect()) == {"train"}
