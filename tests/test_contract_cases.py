"""Hand-written cases with their expected rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowtriage.operators import audit, narrative
from flowtriage.plans import captures, detection

AUDIT = ("id long, timestamp string, ip_hash string, prediction string, confidence double, technique_id string, "
         "tactic string, top_features string, model_version string")


def records(spark, *rows):
    """Made-up audit records: id, time, source, class, confidence."""
    return spark.createDataFrame([(i, t, ip, p, c, None, None, "[]", "1.0.0") for i, t, ip, p, c in rows], AUDIT)


def test_capture_rows_are_appended_once_per_run(spark, sf001, tmp_path):
    first = captures.union_flows(spark, sf001, str(tmp_path)).count()
    assert captures.union_flows(spark, sf001, str(tmp_path)).count() == first
    assert len(list(tmp_path.glob("batch=*"))) == 2


def test_a_task_that_runs_again_sends_only_what_was_never_sent(tmp_path):
    # Made-up threats; the first attempt dies while the generator is at work on the second group.
    threats = pd.DataFrame({"id": range(3 * narrative.GROUP), "attack_type": "Bot"})
    calls = []

    def dying(slots):
        if slots["id"] == narrative.GROUP + 1:
            raise KeyboardInterrupt
        calls.append(slots["id"])
        return f"first {slots['id']}"

    def attempt(generator):
        return next(narrative._narrate_partitions(lambda: generator, str(tmp_path))(iter([threats])))

    with pytest.raises(KeyboardInterrupt):
        attempt(dying)
    (tmp_path / "0" / "cut-off.json").write_text('{"a": ')
    again = []
    out = attempt(lambda slots: again.append(slots["id"]) or f"second {slots['id']}").narrative.tolist()
    n = narrative.GROUP
    assert calls == list(range(n + 1)) and again == list(range(2 * n, 3 * n))
    assert out[:n] == [f"first {i}" for i in range(n)] and out[2 * n:] == [f"second {i}" for i in range(2 * n, 3 * n)]
    assert set(out[n:2 * n]) == {"LLM unavailable: sent before, but the answer was lost"}
    assert attempt(lambda slots: again.append(slots["id"])).narrative.tolist() == out and len(again) == n


def test_each_threat_is_sent_once_however_often_a_plan_runs(spark, sf001, tmp_path):
    log = tmp_path / "calls"
    log.mkdir()

    def factory():
        import uuid
        return lambda slots: (log / uuid.uuid4().hex).write_text(str(slots["id"])) and f"text {slots['id']}"

    prompts = narrative.build_prompt(records(spark, *[(i, "2024-01-01T00:00:00+00:00", None, "Bot", 0.9)
                                                      for i in range(40)])).repartition(2, "id")
    told = narrative.generate_narratives(prompts, factory)
    first = {(r.id, r.narrative) for r in told.collect()}
    assert first == {(r.id, r.narrative) for r in told.collect()} == {(i, f"text {i}") for i in range(40)}
    assert sorted(int(f.read_text()) for f in log.iterdir()) == list(range(40))


def test_privacy_rules(spark):
    good = "0123456789abcdef"
    log = records(spark, (1, "2024-01-01T00:00:00+00:00", good, "BENIGN", 0.9),
                  (2, "2024-01-01T00:00:00+00:00", good + "\n", "BENIGN", 0.9),
                  (3, "2024-01-01T00:00:00+00:00", good[:-1] + "G", "seen at 10.1.2.3.", 0.9),
                  (4, "2024-01-01T00:00:00+00:00", "10.1.2.3", "Bot", 0.9),
                  (5, "2024-01-01T00:00:00+00:00", good, "version 1.2.3.4.5", 0.9))
    got = sorted(map(tuple, audit.audit_privacy_check(log).collect()))
    assert got == [(2, "ip_hash_format"), (3, "ip_hash_format"), (4, "ip_hash_format"), (4, "raw_ip")]


def test_incidents_part_after_more_than_an_hour(spark):
    log = records(
        spark, (5, "2024-01-01T10:00:00+00:00", "a", "PortScan", 0.7), (3, "2024-01-01T11:00:00+00:00", "a", "DDoS", 0.8),
        (2, "2024-01-01T11:00:00+00:00", "a", "Bot", 0.6), (9, "2024-01-01T11:30:00+00:00", "a", "BENIGN", 0.99),
        (1, "2024-01-01T12:00:00.5+00:00", "a", "PortScan", 0.9), (4, "2024-01-01T12:00:00.5+00:00", "a", "PortScan", 0.5),
        (6, "2024-01-01T10:00:00+00:00", "b", "Bot", 0.4))
    when = lambda h, m=0, s=0, us=0: dt.datetime(2024, 1, 1, h, m, s, us)
    got = sorted(map(tuple, audit.threat_incidents(log).collect()))
    assert got == [("a", when(10), when(11), 3, ["PortScan", "Bot", "DDoS"], 0.8),
                   ("a", when(12, us=500000), when(12, us=500000), 2, ["PortScan"], 0.9),
                   ("b", when(10), when(10), 1, ["Bot"], 0.4)]


def test_audit_job_writes_no_narratives(spark, sf001, tmp_path):
    appended = detection.append_audit(spark, sf001, str(tmp_path))
    assert appended.count() > 0 and appended.select("id").distinct().count() == appended.count()
    results = spark.read.parquet(str(tmp_path / "results"))
    assert results.where(F.col("narrative").isNotNull()).count() == 0


def test_attribution_jobs_agree(spark, sf001):
    top = {}
    for r in detection.top_attributions(spark, sf001).orderBy("rank").collect():
        top.setdefault(r.request_id, []).append(r.shap_value)
    texts = {r.request_id: r.top_features for r in detection.attributions_to_json(spark, sf001).collect()}
    assert top.keys() == texts.keys() and all(t.count('"feature"') == 5 for t in texts.values())
    for values in top.values():
        sizes = [abs(v) for v in values]
        assert len(values) == 5 and sizes == sorted(sizes, reverse=True)
    explained = detection.explain_flows(spark, sf001)
    assert explained.count() >= len(top)


def test_folder_without_captures_is_an_error(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no capture")
    with pytest.raises(Exception):
        captures.preprocess_capture_folder(spark, str(tmp_path)).count()
