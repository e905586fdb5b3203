import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtriage.operators import audit as audit_ops, trees
from flowtriage.plans import detection
from flowtriage.session import run_folder
from flowtriage.sources.audit_store import AuditStore, audit_day
from flowtriage.sources.tables import read_table
from tests.helpers import assert_same_rows, duck

CASES = [
    ("parse_requests", detection.PARSE_REQUESTS_SQL),
    ("quarantine_bad_requests", detection.QUARANTINE_BAD_REQUESTS_SQL),
    ("pseudonymize_ip", detection.PSEUDONYMIZE_IP_SQL),
    ("align_features", detection.ALIGN_FEATURES_SQL),
    ("assign_audit_ids", detection.ASSIGN_AUDIT_IDS_SQL),
    ("score_flows", detection.SCORE_FLOWS_SQL),
    ("quarantine_summary", detection.QUARANTINE_SUMMARY_SQL),
    ("model_bundle", detection.MODEL_BUNDLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detection_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(detection, name)(spark, data_dir), sql, data_dir)


def test_pseudonyms_of_known_addresses(spark):
    from flowtriage.functions import pseudonymize_ip
    df = spark.createDataFrame([("192.168.1.1",), ("192.168.1.100",), ("0.0.0.0",)], "ip string")
    got = [r[0] for r in df.select(pseudonymize_ip(F.col("ip"))).collect()]
    assert got == ["c5eb5a4cc76a5cdb", "2a39f1eedcd9f986", "19e36255972107d4"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detection_batch_and_audit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    work = run_folder(spark, "detect-test")
    model = detection.load_model(spark, data_dir)
    store = AuditStore(spark, os.path.join(work, "audit"))
    existing = read_table(spark, data_dir, "audit_log")
    parsed = detection.parsed_requests(spark, data_dir)
    out = detection.run_detection(spark, model, parsed, os.path.join(work, "results"), store, "b1",
                                  existing_log=existing)
    rows = out.collect()
    n_distinct = duck(data_dir).execute(
        "SELECT count(DISTINCT request_id) FROM detection_requests").fetchall()[0][0]
    assert len(rows) == n_distinct
    valid = [r for r in rows if r.error is None]
    for r in rows:
        if r.error is not None:
            assert r.prediction is None and r.top_features is None and r.narrative is None
        else:
            assert len(r.top_features) == 5
            assert (r.narrative is None) == (r.prediction == "BENIGN")
            assert (r.technique_id is None) == (r.prediction == "BENIGN")
    records = store.read().collect()
    assert len(records) == len(valid)
    start = existing.agg(F.max("id")).first()[0] or 0
    assert sorted(r.id for r in records) == list(range(start + 1, start + 1 + len(valid)))
    by_request = {r.request_id: r for r in records}
    order = sorted(valid, key=lambda r: (by_request[r.request_id].timestamp, r.request_id))
    assert [by_request[r.request_id].id for r in order] == sorted(by_request[r.request_id].id for r in order)
    for r in records:
        assert json.loads(r.top_features)[0]["feature"]
    problems = audit_ops.audit_privacy_check(store.read().drop("batch", "request_id")).collect()
    assert problems == []
    # A rerun over the same requests audits nothing new.
    detection.run_detection(spark, model, parsed, os.path.join(work, "results"), store, "b2",
                            existing_log=existing)
    assert store.read().count() == len(valid)
    # Retrying the first batch replaces its records instead of adding to them.
    detection.run_detection(spark, model, parsed, os.path.join(work, "results"), store, "b1",
                            existing_log=existing)
    assert store.read().count() == len(valid)


def test_batches_read_only_their_own_days(spark, sf001):
    model = detection.load_model(spark, sf001)
    work = run_folder(spark, "days-test")
    store = AuditStore(spark, os.path.join(work, "audit"))
    parsed = detection.parsed_requests(spark, sf001)
    days = sorted(r[0] for r in parsed.where("valid").select(audit_day(F.col("received_at"))).distinct().collect())
    run = lambda rows, name: detection.run_detection(spark, model, rows, os.path.join(work, "results"), store, name,
                                                     factory=None)
    run(parsed, "all")
    assert sorted(r[0] for r in store.read().select("date").distinct().collect()) == days
    one = store.read(days[:1])
    assert one.inputFiles() and all(f"date={days[0]}" in f for f in one.inputFiles())
    last = store.last_id("next")
    run(parsed.where(audit_day(F.col("received_at")) == days[0]), "again")
    assert store.last_id("next") == last and store.batch("again").count() == 0


def test_requests_are_explained_in_many_tasks(spark, sf001):
    work = run_folder(spark, "many-tasks")
    detection.detect_requests_batch(spark, sf001, work_dir=work)
    files = spark.read.parquet(os.path.join(work, "results")).select(F.input_file_name()).distinct().count()
    assert files == int(spark.conf.get("spark.sql.shuffle.partitions"))
