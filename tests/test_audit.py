import json
import os

import pytest
from pyspark.sql import functions as F

from flowtriage.operators import narrative
from flowtriage.plans import audit
from tests.helpers import assert_same_rows, duck

CASES = [
    ("recent_audit", audit.RECENT_AUDIT_SQL),
    ("audit_view", audit.AUDIT_VIEW_SQL),
    ("severity", audit.SEVERITY_SQL),
    ("threat_kpis", audit.THREAT_KPIS_SQL),
    ("top_attack", audit.TOP_ATTACK_SQL),
    ("threat_feed", audit.THREAT_FEED_SQL),
    ("latest_threat", audit.LATEST_THREAT_SQL),
    ("dashboard_snapshot", audit.DASHBOARD_SNAPSHOT_SQL),
    ("audit_technique_summary", audit.AUDIT_TECHNIQUE_SUMMARY_SQL),
    ("source_threat_ranking", audit.SOURCE_THREAT_RANKING_SQL),
    ("model_version_summary", audit.MODEL_VERSION_SUMMARY_SQL),
    ("audit_privacy_check", audit.AUDIT_PRIVACY_CHECK_SQL),
    ("explode_attributions", audit.EXPLODE_ATTRIBUTIONS_SQL),
    ("attribution_feature_summary", audit.ATTRIBUTION_FEATURE_SUMMARY_SQL),
    ("source_technique_profile", audit.SOURCE_TECHNIQUE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(audit, name)(spark, data_dir), sql, data_dir)


def test_approx_sources_within_five_percent(spark, sf01):
    got = {r[0]: r[1] for r in audit.distinct_sources_per_technique_approx(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT technique_id, count(DISTINCT ip_hash) FROM audit_log "
        "WHERE technique_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _py_lines(text):
    try:
        arr = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return None
    return "\n".join(f"  - {e.get('feature')}: SHAP value {e.get('shap_value')}" for e in arr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_format_attributions_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = audit.audit_log(spark, data_dir).select("id", "top_features").collect()
    want = {r.id: _py_lines(r.top_features) for r in raw}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.id: r.text for r in audit.format_attributions(spark, data_dir).collect()}
    assert got == want


def test_format_numbers_like_python(spark):
    # Made-up attribution lists covering integers, exponents and long digits.
    cases = ['[{"feature": "a", "shap_value": 12}]',
             '[{"feature": "b", "shap_value": 1e-4}, {"feature": "c", "shap_value": 12.0}]',
             '[{"feature": "d", "shap_value": -0.058}, {"feature": "e", "shap_value": 2.31}]',
             '[{"feature": "f", "shap_value": 1.5e-05}, {"feature": "g", "shap_value": 1e16}]',
             '[{"feature": "h", "shap_value": 123456789.125}, {"feature": "i", "shap_value": 0.1}]',
             '[]', 'not json', '[1, 2]', None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "id long, top_features string")
    got = {r.id: r.text for r in df.select(
        "id", audit.attributions.format_attribution_lines(F.col("top_features")).alias("text")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == _py_lines(c), (c, got[i])


def test_build_prompt_and_narratives(spark, sf001):
    prompts = audit.build_prompt(spark, sf001)
    rows = prompts.collect()
    threats = duck(sf001).execute(
        "SELECT count(*) FROM audit_log WHERE prediction <> 'BENIGN' AND top_features IS NOT NULL"
    ).fetchall()[0][0]
    assert len(rows) == threats
    for r in rows:
        assert r.attack_type != "BENIGN"
        assert r.confidence.count(".") == 1 and len(r.confidence.split(".")[1]) == 2
        assert r.features_text in r.prompt and r.technique in r.prompt
    narratives = audit.narrate_threats(spark, sf001).collect()
    assert {n.id for n in narratives} == {r.id for r in rows}
    assert all(n.narrative for n in narratives)


def test_narrative_failure_keeps_row(spark, sf001):
    def broken():
        def gen(slots):
            raise RuntimeError("service down")
        return gen
    out = audit.narrate_threats(spark, sf001, factory=broken).collect()
    assert out and all(n.narrative == "LLM unavailable: service down" for n in out)


@pytest.mark.parametrize("name", ["format_attributions", "build_prompt"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_jobs_match_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(audit, name)(spark, data_dir), getattr(audit, name.upper() + "_SQL"),
                     data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_technique_trend_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(audit.technique_trend(spark, data_dir), audit.TECHNIQUE_TREND_SQL, data_dir)


def test_tasks_have_a_bounded_number_of_threats(spark, monkeypatch):
    monkeypatch.setattr(narrative, "TASK_THREATS", 10)
    slots = dict.fromkeys(("attack_type", "confidence", "technique", "tactic", "features_text"), F.lit("x"))
    told = narrative.generate_narratives(spark.range(95).coalesce(1).withColumns(slots))
    assert told.rdd.getNumPartitions() == 10
    assert told.where("narrative LIKE 'This flow%'").count() == 95
