"""Jobs over the audit log: the audit endpoint, dashboard figures, summaries
and privacy checks.  Each reads ``audit_log`` from the data folder.

The ``*_SQL`` constants state the same results in SQL (DuckDB dialect) over
the tables registered by name; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtriage.operators import attributions, audit as ops, narrative
from flowtriage.session import run_folder
from flowtriage.sources.tables import read_table


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_log")


def recent_audit(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The newest records, as the audit endpoint serves them."""
    return ops.recent_audit(audit_log(spark, data_dir), limit)


def audit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's audit tab."""
    return ops.audit_view(audit_log(spark, data_dir))


def severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity grade of every record."""
    return ops.severity_grades(audit_log(spark, data_dir))


def threat_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over the newest 200 records."""
    return ops.threat_kpis(audit_log(spark, data_dir))


def top_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent attack class over the newest 200 records."""
    return ops.top_attack(audit_log(spark, data_dir))


def threat_feed(spark: SparkSession, data_dir: str, show_benign: bool = False) -> DataFrame:
    """Live threat feed."""
    return ops.threat_feed(audit_log(spark, data_dir), show_benign=show_benign)


def latest_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest threat among the newest 200 records."""
    return ops.latest_threat(audit_log(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard figures in one pass."""
    return ops.dashboard_snapshot(audit_log(spark, data_dir))


def audit_technique_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected techniques with sources, confidence and time span."""
    return ops.audit_technique_summary(audit_log(spark, data_dir))


def source_threat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 pseudonymous sources by threats."""
    return ops.source_threat_ranking(audit_log(spark, data_dir))


def model_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per model version."""
    return ops.model_version_summary(audit_log(spark, data_dir))


def audit_privacy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records breaking the pseudonymisation rules."""
    return ops.audit_privacy_check(audit_log(spark, data_dir))


def distinct_sources_per_technique_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sources per technique (HyperLogLog++)."""
    return ops.distinct_sources_per_technique_approx(audit_log(spark, data_dir))


def technique_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly detections per technique, for trend charts and alerting."""
    return ops.technique_trend(audit_log(spark, data_dir))


def source_technique_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Techniques detected from each pseudonymous source, with first and last sighting."""
    return ops.source_technique_profile(audit_log(spark, data_dir))


def threat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's threats grouped into incidents with all their attack stages."""
    return ops.threat_incidents(audit_log(spark, data_dir))


def explode_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-feature element of each record."""
    return attributions.explode_attributions(audit_log(spark, data_dir))


def attribution_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how strongly each feature drives each detected class.

    Elements keep their record's class as they are unpacked, so no join is
    needed; grouped by (prediction, feature), combined map-side.
    """
    audit = audit_log(spark, data_dir)
    elements = attributions.explode_attributions(audit, keep=["prediction"]).where(
        F.col("feature").isNotNull() & F.col("shap_value").isNotNull())
    return elements.groupBy("prediction", "feature").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
        F.avg("shap_value").alias("mean_shap"))


def format_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt bullet text of each record's attributions."""
    return attributions.format_attributions(audit_log(spark, data_dir))


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrative prompt for each threat record."""
    return narrative.build_prompt(audit_log(spark, data_dir))


def narrate_threats(spark: SparkSession, data_dir: str, factory=narrative.TemplateNarrator,
                    out_dir: str | None = None) -> DataFrame:
    """Narratives for every threat record, written once and read back.

    Writing before use means a retried or re-planned stage never calls the
    generator a second time for the rows already written.
    """
    prompts = narrative.build_prompt(audit_log(spark, data_dir))
    target = out_dir or run_folder(spark, "narratives")
    narrative.generate_narratives(prompts, factory).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_INSTANT = 'CAST("timestamp" AS TIMESTAMPTZ)'
_WINDOW = (f"(SELECT *, {_INSTANT} AS inst FROM audit_log "
           "ORDER BY inst DESC, id DESC LIMIT 200)")
_SEVERITY = ("CASE WHEN prediction = 'BENIGN' THEN NULL WHEN confidence > 0.9 THEN 'high' "
             "ELSE 'medium' END")
_ALL = "id, \"timestamp\", ip_hash, prediction, confidence, technique_id, tactic, top_features, model_version"

RECENT_AUDIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY inst DESC, id DESC) AS INTEGER) AS rank, {_ALL}
FROM (SELECT *, {_INSTANT} AS inst FROM audit_log) a QUALIFY rank <= 100
"""

AUDIT_VIEW_SQL = (f"SELECT id, \"timestamp\", ip_hash, prediction, confidence, technique_id, "
                  f"model_version FROM {_WINDOW} w")

SEVERITY_SQL = f"SELECT id, prediction, confidence, {_SEVERITY} AS severity FROM audit_log"

_KPIS = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE prediction <> 'BENIGN') AS threats,
       coalesce(round(count(*) FILTER (WHERE prediction <> 'BENIGN')::DOUBLE
                      / nullif(count(*), 0) * 100, 1), 0.0) AS threat_rate,
       avg(confidence) AS mean_confidence
FROM {_WINDOW} w
"""

THREAT_KPIS_SQL = _KPIS

_TOP = f"""
SELECT (SELECT prediction FROM c ORDER BY n DESC, prediction LIMIT 1) AS top_attack,
       coalesce((SELECT max(n) FROM c), 0) AS detections
"""
_COUNTS = (f"c AS (SELECT prediction, count(*) AS n FROM {_WINDOW} w "
           "WHERE prediction <> 'BENIGN' GROUP BY prediction)")

TOP_ATTACK_SQL = f"WITH {_COUNTS} {_TOP}"

THREAT_FEED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY inst DESC, id DESC) AS INTEGER) AS rank, id, "timestamp",
       prediction, confidence, technique_id, tactic, {_SEVERITY} AS severity
FROM {_WINDOW} w WHERE prediction <> 'BENIGN' QUALIFY rank <= 50
"""

LATEST_THREAT_SQL = f"""
SELECT id, "timestamp", prediction, round(confidence * 100, 2) AS confidence_pct,
       technique_id, tactic, ip_hash
FROM {_WINDOW} w WHERE prediction <> 'BENIGN' ORDER BY inst DESC, id DESC LIMIT 1
"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH {_COUNTS}, k AS ({_KPIS}), t AS ({_TOP})
SELECT k.total, k.threats, k.threat_rate, k.mean_confidence, t.top_attack,
       (SELECT id FROM {_WINDOW} w WHERE prediction <> 'BENIGN'
        ORDER BY inst DESC, id DESC LIMIT 1) AS latest_threat_id
FROM k, t
"""

AUDIT_TECHNIQUE_SUMMARY_SQL = f"""
SELECT technique_id, min(tactic) AS tactic, count(*) AS detections,
       count(DISTINCT ip_hash) AS sources, avg(confidence) AS mean_confidence,
       min({_INSTANT}) AS first_seen, max({_INSTANT}) AS last_seen
FROM audit_log WHERE technique_id IS NOT NULL GROUP BY technique_id
"""

SOURCE_THREAT_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY threats DESC, records DESC, ip_hash) AS INTEGER) AS rank,
       ip_hash, records, threats, threats::DOUBLE / records AS threat_share
FROM (SELECT ip_hash, count(*) AS records,
             count(*) FILTER (WHERE prediction <> 'BENIGN') AS threats
      FROM audit_log GROUP BY ip_hash) s
WHERE threats > 0 QUALIFY rank <= 20
"""

MODEL_VERSION_SUMMARY_SQL = f"""
SELECT model_version, count(*) AS records,
       count(*) FILTER (WHERE prediction <> 'BENIGN') AS threats,
       count(*) FILTER (WHERE prediction <> 'BENIGN')::DOUBLE / count(*) * 100 AS threat_rate,
       avg(confidence) AS mean_confidence, min({_INSTANT}) AS first_seen,
       max({_INSTANT}) AS last_seen
FROM audit_log GROUP BY model_version
"""

_IP = ops.IPV4_PATTERN
AUDIT_PRIVACY_CHECK_SQL = f"""
SELECT id, 'ip_hash_format' AS problem FROM audit_log
WHERE NOT coalesce(regexp_matches(ip_hash, '{ops.HASH_PATTERN}'), false)
UNION ALL
SELECT id, 'raw_ip' AS problem FROM audit_log
WHERE coalesce(regexp_matches("timestamp", '{_IP}'), false)
   OR coalesce(regexp_matches(ip_hash, '{_IP}'), false)
   OR coalesce(regexp_matches(prediction, '{_IP}'), false)
   OR coalesce(regexp_matches(technique_id, '{_IP}'), false)
   OR coalesce(regexp_matches(tactic, '{_IP}'), false)
   OR coalesce(regexp_matches(top_features, '{_IP}'), false)
   OR coalesce(regexp_matches(model_version, '{_IP}'), false)
"""

_ELEMENTS = """
SELECT id, prediction, CAST(pos - 1 AS INTEGER) AS position, e
FROM (SELECT id, prediction, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos
      FROM (SELECT id, prediction,
                   CASE WHEN json_valid(top_features) AND json_type(top_features) = 'ARRAY'
                        THEN CAST(top_features AS JSON[]) END AS arr
            FROM audit_log) a) x
"""

EXPLODE_ATTRIBUTIONS_SQL = f"""
SELECT id, position, json_extract_string(e, '$.feature') AS feature,
       TRY_CAST(json_extract(e, '$.shap_value') AS DOUBLE) AS shap_value
FROM ({_ELEMENTS}) y
"""

ATTRIBUTION_FEATURE_SUMMARY_SQL = f"""
SELECT prediction, feature, count(*) AS appearances, avg(abs(shap_value)) AS mean_abs_shap,
       avg(shap_value) AS mean_shap
FROM (SELECT prediction, json_extract_string(e, '$.feature') AS feature,
             TRY_CAST(json_extract(e, '$.shap_value') AS DOUBLE) AS shap_value
      FROM ({_ELEMENTS}) y) z
WHERE feature IS NOT NULL AND shap_value IS NOT NULL
GROUP BY prediction, feature
"""

_NUM = """CASE json_type(e, '$.shap_value')
    WHEN 'DOUBLE' THEN CAST(CAST(json_extract(e, '$.shap_value') AS DOUBLE) AS VARCHAR)
    WHEN 'NULL' THEN 'None'
    ELSE coalesce(json_extract_string(e, '$.shap_value'), 'None') END"""

FORMAT_ATTRIBUTIONS_SQL = f"""
WITH arrays AS (
  SELECT id, CAST(top_features AS JSON[]) AS arr FROM audit_log
  WHERE CASE WHEN json_valid(top_features) THEN json_type(top_features) = 'ARRAY' END),
objects AS (
  SELECT id FROM arrays
  WHERE coalesce(list_bool_and(list_transform(arr, lambda x: json_type(x) = 'OBJECT')), true)),
lines AS (
  SELECT id, pos, '  - ' || coalesce(json_extract_string(e, '$.feature'), 'None')
                  || ': SHAP value ' || {_NUM} AS line
  FROM (SELECT id, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos FROM arrays) u)
SELECT o.id, coalesce(string_agg(l.line, chr(10) ORDER BY l.pos), '') AS text
FROM objects o LEFT JOIN lines l ON l.id = o.id GROUP BY o.id
"""


def _prompt_sql() -> str:
    from flowtriage.operators.intel import CATALOG
    names = " ".join(f"WHEN '{tid}' THEN '{name}'" for _, tid, name, _, _ in CATALOG)
    slots = {
        "attack_type": "a.prediction",
        "technique": f"CASE WHEN (CASE a.technique_id {names} END) IS NULL THEN 'Unknown' "
                     f"ELSE (CASE a.technique_id {names} END) || ' (' || a.technique_id || ')' END",
        "tactic": "coalesce(a.tactic, 'Unknown')",
        "confidence": "printf('%.2f', a.confidence)",
        "features_text": "f.text",
    }
    pieces, rest = [], narrative.PROMPT_TEMPLATE
    while rest:
        start = rest.find("{")
        if start < 0:
            pieces.append("'" + rest.replace("'", "''") + "'")
            break
        end = rest.index("}", start)
        if start:
            pieces.append("'" + rest[:start].replace("'", "''") + "'")
        pieces.append(rest[start + 1:end])
        rest = rest[end + 1:]
    cols = ", ".join(f"{v} AS {k}" for k, v in slots.items())
    return f"""
SELECT id, attack_type, technique, tactic, confidence, features_text,
       {" || ".join(pieces)} AS prompt
FROM (SELECT a.id, {cols}
      FROM audit_log a JOIN ({FORMAT_ATTRIBUTIONS_SQL}) f ON f.id = a.id
      WHERE a.prediction <> 'BENIGN') s
"""


BUILD_PROMPT_SQL = _prompt_sql()

TECHNIQUE_TREND_SQL = f"""
SELECT date_trunc('hour', {_INSTANT}) AS hour, technique_id, count(*) AS detections,
       count(*) FILTER (WHERE confidence > 0.9) AS high_severity,
       count(DISTINCT ip_hash) AS sources, avg(confidence) AS mean_confidence
FROM audit_log WHERE technique_id IS NOT NULL GROUP BY 1, 2
"""

SOURCE_TECHNIQUE_PROFILE_SQL = f"""
SELECT ip_hash, technique_id, count(*) AS detections, avg(confidence) AS mean_confidence,
       min({_INSTANT}) AS first_seen, max({_INSTANT}) AS last_seen
FROM audit_log WHERE technique_id IS NOT NULL GROUP BY ip_hash, technique_id
"""
