"""Detection jobs: requests in, scored, explained, enriched, narrated and
audited detections out.

``detect`` is the whole chain for one batch of requests (a table, or one
micro-batch of a stream).  Its result is written once and read back, so
the Python stages (TreeSHAP, narratives) never run twice for a request,
and the audit records are derived from that written result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtriage.functions.privacy import pseudonymize_ip as pseudonym
from flowtriage.functions.timecols import utc_hour
from flowtriage.operators import attributions, counterfactual, features, intel, narrative, shap, trees
from flowtriage.operators import requests as req
from flowtriage.operators.ordering import number_rows
from flowtriage.plans.flows import CLEAN_FLOWS_SQL as _CLEAN, clean_rows
from flowtriage.schema import FLOW_FIELDS as _FIELDS
from flowtriage.session import run_folder
from flowtriage.sources import model_store
from flowtriage.sources.audit_store import AuditStore, audit_day
from flowtriage.sources.tables import read_table

MODEL_VERSION = "1.0.0"

RESULT_COLUMNS = ["request_id", "prediction", "confidence", "top_features", "technique_id",
                  "technique_name", "tactic", "url", "narrative", "error"]


def load_model(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> trees.TreeEnsemble:
    return trees.load_ensemble(read_table(spark, data_dir, "tree_nodes"),
                               read_table(spark, data_dir, "model_features"), version)


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.parse_requests(read_table(spark, data_dir, "detection_requests"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_requests(spark, data_dir).where(F.col("valid"))


# -- the detection chain ----------------------------------------------------

def explain_requests(model: trees.TreeEnsemble, parsed: DataFrame,
                     keep: tuple[str, ...] = ("request_id", "received_at", "source_ip"),
                     derive_missing: bool = False) -> DataFrame:
    """Align, score and explain requests: adds prediction, confidence,
    ``__class_idx``, base_value and shap_values.

    Rows whose ``valid`` flag (when present) is false are carried through
    with nulls, so valid and invalid requests share one pass.
    """
    valid = F.col("valid") if "valid" in parsed.columns else F.lit(True)
    extra = [c for c in ("valid", "reason") if c in parsed.columns and c not in keep]
    aligned = req.align_features(parsed, model.feature_names, keep=[*keep, *extra],
                                 derive_missing=derive_missing)
    scored = trees.score_columns(model, aligned)
    masked = scored.withColumns({c: F.when(valid, F.col(c)) for c in
                                 ("__class_idx", "prediction", "confidence")})
    return shap.explain(model, masked, keep=[*keep, *extra, "prediction", "confidence", "__class_idx"])


def detect(model: trees.TreeEnsemble, parsed: DataFrame, factory=narrative.TemplateNarrator,
           salt: str | None = None, derive_missing: bool = False) -> DataFrame:
    """Detections for parsed requests: one row per request, in one pass.

    Invalid requests get their validation failure in ``error`` and nulls
    elsewhere.  Carries ``received_at`` and ``ip_hash`` for the audit write.
    Requests are scored as sent (absent features count 0) unless
    ``derive_missing`` fills absent ratio features from the raw measures.
    Without a ``factory`` no narratives are written.
    """
    explained = explain_requests(model, parsed, derive_missing=derive_missing)
    valid = F.col("valid")
    top = attributions.top_attributions(F.col("shap_values"), model.feature_names)
    tech = intel.technique_for(F.col("prediction"))
    enriched = explained.select(
        "request_id", "received_at",
        F.when(valid, pseudonym(F.col("source_ip"), salt)).alias("ip_hash"),
        "prediction", "confidence", F.when(valid, top).alias("top_features"),
        *[tech[c].alias(c) for c in intel.TECHNIQUE_FIELDS],
        F.col("reason").alias("error"))
    if factory is None:
        return enriched.withColumn("narrative", F.lit(None).cast("string"))
    return narrative.narrate_detections(enriched, factory)


def audit_records(detections: DataFrame, model_version: str, first_id_after: int) -> DataFrame:
    """Audit records for scored detections, ids continuing after ``first_id_after``
    in order of arrival time, then request id."""
    scored = detections.where(F.col("error").isNull())
    numbered = number_rows(scored, [F.col("received_at").asc(), F.col("request_id").asc()], "id",
                           start=first_id_after + 1)
    return numbered.select(
        "id", F.col("received_at").alias("timestamp"), "ip_hash", "prediction", "confidence",
        "technique_id", "tactic", attributions.attributions_to_json(F.col("top_features"))
        .alias("top_features"), F.lit(model_version).alias("model_version"), "request_id")


def max_audit_id(*logs: DataFrame) -> int:
    """Largest id over the given audit tables (0 when all are empty)."""
    best = 0
    for log in logs:
        value = log.agg(F.max("id")).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best


def run_detection(spark: SparkSession, model: trees.TreeEnsemble, parsed: DataFrame,
                  results_dir: str, store: AuditStore, batch: str,
                  existing_log: DataFrame | None = None, factory=narrative.TemplateNarrator,
                  check_history: bool = True) -> DataFrame:
    """Detect, persist the detections, then append audit records for scored
    requests not audited before.  Rerunning a batch replaces its own output.

    With ``check_history`` the earlier audit records of the batch's arrival days are
    consulted, so re-submitting requests audits nothing twice.  A caller that already
    guarantees each request arrives once (the streaming job keeps that in its state) turns it off.
    Ids go on where the store's last batch ended; ``existing_log`` counts until there is one.
    """
    batch_dir = os.path.join(results_dir, f"batch={batch}")
    # Explaining and narrating take far longer than moving a request; Spark would join the rows into a few tasks by their size.
    parsed = parsed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "request_id")
    detect(model, parsed, factory).write.mode("overwrite").parquet(batch_dir)
    detections = spark.read.parquet(batch_dir)
    # As many rows as the batch has days.
    days = [r[0] for r in detections.select(audit_day(F.col("received_at"))).distinct().collect()]
    fresh = detections
    if check_history:
        earlier = store.read(days, exclude_batch=batch)
        fresh = detections.join(earlier.select("request_id"), "request_id", "left_anti")
    start = store.last_id(batch)
    if start is None:
        start = max_audit_id(*([existing_log] if existing_log is not None else []))
    store.append(audit_records(fresh, model.model_version, start), batch)
    store.note(batch, start, max(start, max_audit_id(store.batch(batch, days))))
    return detections


# -- jobs -------------------------------------------------------------------

def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests: source address, feature map and validity."""
    return parsed_requests(spark, data_dir).select("request_id", "received_at", "source_ip",
                                                   "features", "valid")


def quarantine_bad_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write requests failing validation, with the reason, to the quarantine table."""
    target = out_dir or run_folder(spark, "quarantine")
    req.quarantined(parsed_requests(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per hour of arrival and reason, with how many
    distinct sources sent them (by pseudonym), to spot broken senders."""
    bad = parsed_requests(spark, data_dir).where(~F.col("valid"))
    return (bad.groupBy(utc_hour(F.col("received_at")).alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(pseudonym(F.col("source_ip"))).alias("sources")))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each model feature between the clean captured
    flows (the training population) and the valid detection requests."""
    from flowtriage.operators import drift
    model = load_model(spark, data_dir)
    reference = features.add_derived_features(clean_rows(spark, data_dir))
    current = req.align_features(valid_requests(spark, data_dir), model.feature_names)
    rows = drift.feature_drift(reference, current, model.feature_names)
    return spark.createDataFrame(rows, "feature string, psi double, reference_rows long, "
                                       "current_rows long, status string")


def pseudonymize_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonym of every request's source address."""
    parsed = parsed_requests(spark, data_dir).where(F.col("source_ip").isNotNull())
    return parsed.select("request_id", "source_ip", pseudonym(F.col("source_ip")).alias("ip_hash"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests forced onto the model's feature order."""
    model = load_model(spark, data_dir)
    return req.align_features(valid_requests(spark, data_dir), model.feature_names)


def assign_audit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit ids for the valid requests, continuing after the existing log."""
    start = max_audit_id(read_table(spark, data_dir, "audit_log")) + 1
    valid = valid_requests(spark, data_dir).select("request_id", "received_at")
    numbered = number_rows(valid, [F.col("received_at").asc(), F.col("request_id").asc()], "id",
                           start=start)
    return numbered.select("request_id", "id", F.col("received_at").alias("timestamp"))


def score_flows(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Predicted class and confidence of every clean flow under the exported
    model (or under a saved bundle, such as a trained forest, when given)."""
    model = model_store.load_bundle(spark, bundle_path) if bundle_path else load_model(spark, data_dir)
    flows = features.add_derived_features(clean_rows(spark, data_dir))
    scored = trees.score_columns(model, flows)
    return scored.select("flow_id", "source_ip", "timestamp", "label", "prediction", "confidence")


def explain_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """TreeSHAP attributions of each valid request for its predicted class."""
    model = load_model(spark, data_dir)
    explained = explain_requests(model, valid_requests(spark, data_dir).drop("valid", "reason"),
                                 keep=("request_id",))
    return explained.select("request_id", "prediction",
                            attributions.round_like_python(F.col("base_value"), 4).alias("base_value"),
                            "shap_values")


def counterfactual_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each threat among the valid requests, the single features that could have made it benign, and how far off."""
    model = load_model(spark, data_dir)
    return counterfactual.counterfactuals(model, req.align_features(valid_requests(spark, data_dir), model.feature_names))


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(spark, data_dir)
    explained = explain_requests(model, valid_requests(spark, data_dir).drop("valid", "reason"),
                                 keep=("request_id",))
    return explained.select("request_id", attributions.top_attributions(
        F.col("shap_values"), model.feature_names).alias("top"))


def top_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest attributions of each valid request, one row each."""
    return _top(spark, data_dir).select("request_id", F.posexplode("top").alias("pos", "e")).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.feature").alias("feature"), F.col("e.shap_value").alias("shap_value"))


def attributions_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit-log JSON text of each valid request's top attributions."""
    return _top(spark, data_dir).select(
        "request_id", attributions.attributions_to_json(F.col("top")).alias("top_features"))


def model_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every exported model version as a bundle and describe the reloaded bundles."""
    target = out_dir or run_folder(spark, "bundle")
    nodes = read_table(spark, data_dir, "tree_nodes")
    feats = read_table(spark, data_dir, "model_features")
    versions = [r[0] for r in nodes.select("model_version").distinct().collect()]
    for v in versions:
        model = trees.load_ensemble(nodes, feats, v)
        model_store.save_bundle(spark, model, os.path.join(target, f"v={v}"))
    out = None
    for v in versions:
        s = model_store.bundle_summary(spark, os.path.join(target, f"v={v}"))
        out = s if out is None else out.unionByName(s)
    return out


def detect_requests_batch(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          factory=narrative.TemplateNarrator,
                          bundle_path: str | None = None) -> DataFrame:
    """Validate, score, explain, enrich, narrate and audit a table of requests.

    The model is the exported node table of the data folder, or a saved
    bundle (for example one written by a training job) when given.
    """
    work = work_dir or run_folder(spark, "detection")
    model = model_store.load_bundle(spark, bundle_path) if bundle_path else load_model(spark, data_dir)
    store = AuditStore(spark, os.path.join(work, "audit"))
    detections = run_detection(spark, model, parsed_requests(spark, data_dir),
                               os.path.join(work, "results"), store, "b" + uuid.uuid4().hex,
                               existing_log=read_table(spark, data_dir, "audit_log"), factory=factory)
    return detections.select(*RESULT_COLUMNS)


def append_audit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run detection over the requests and return the audit records it appended."""
    work = work_dir or run_folder(spark, "detection")
    model = load_model(spark, data_dir)
    store = AuditStore(spark, os.path.join(work, "audit"))
    batch = "b" + uuid.uuid4().hex
    run_detection(spark, model, parsed_requests(spark, data_dir), os.path.join(work, "results"),
                  store, batch, existing_log=read_table(spark, data_dir, "audit_log"), factory=None)
    return store.batch(batch).select(
        "id", "timestamp", "ip_hash", "prediction", "confidence", "technique_id", "tactic",
        "top_features", "model_version")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), where SQL can state them.


_NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

_PARSED = f"""
SELECT request_id, received_at, body,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
FROM (SELECT DISTINCT ON (request_id) * FROM detection_requests) d
"""

_CHECKED = f"""
SELECT request_id, received_at, body, is_object,
       CASE WHEN is_object THEN json_type(body, '$.features') END AS ftype,
       CASE WHEN is_object AND json_type(body, '$.features') = 'OBJECT'
            THEN coalesce(list_bool_and(list_transform(json_extract(body, '$.features.*'),
                                                       lambda v: json_type(v) IN {_NUMERIC_JSON})), true)
       END AS numeric,
       CASE WHEN is_object THEN json_type(body, '$.source_ip') END AS stype
FROM ({_PARSED}) p
"""

_REASONED = f"""
SELECT *,
       CASE WHEN NOT is_object THEN 'malformed_json'
            WHEN ftype IS DISTINCT FROM 'OBJECT' THEN 'bad_features'
            WHEN NOT numeric THEN 'bad_value'
            WHEN stype IS NOT NULL AND stype <> 'VARCHAR' THEN 'bad_source_ip' END AS reason,
       CASE WHEN NOT is_object THEN NULL
            WHEN stype IS NULL THEN '0.0.0.0'
            WHEN stype = 'VARCHAR' THEN json_extract_string(body, '$.source_ip') END AS source_ip
FROM ({_CHECKED}) c
"""

PARSE_REQUESTS_SQL = f"""
SELECT request_id, received_at, source_ip,
       CASE WHEN reason IS NULL THEN CAST(json_extract(body, '$.features') AS MAP(VARCHAR, DOUBLE))
       END AS features,
       reason IS NULL AS valid
FROM ({_REASONED}) r
"""

QUARANTINE_BAD_REQUESTS_SQL = f"""
SELECT request_id, received_at, body, reason FROM ({_REASONED}) r WHERE reason IS NOT NULL
"""

PSEUDONYMIZE_IP_SQL = f"""
SELECT request_id, source_ip, substr(sha256(source_ip), 1, 16) AS ip_hash
FROM ({_REASONED}) r WHERE source_ip IS NOT NULL
"""

_FEATURE_NAMES = [n for n, t in _FIELDS[7:25]] + ["fwd_bwd_ratio", "fwd_bytes_ratio", "pkt_rate"]


def _align_sql() -> str:
    cols = ", ".join(
        f"coalesce(max(v) FILTER (WHERE k = (SELECT feature_name FROM model_features "
        f"WHERE model_version = '1.0.0' AND position = {i})), 0.0) AS {n}"
        for i, n in enumerate(_FEATURE_NAMES))
    return f"""
SELECT request_id, {cols}
FROM (SELECT r.request_id, e.key AS k, e.value AS v
      FROM (SELECT request_id, CAST(json_extract(body, '$.features') AS MAP(VARCHAR, DOUBLE)) AS m
            FROM ({_REASONED}) x WHERE reason IS NULL) r
      LEFT JOIN LATERAL (SELECT unnest(map_entries(r.m), recursive := true)) e ON true) kv
GROUP BY request_id
"""


ALIGN_FEATURES_SQL = _align_sql()

ASSIGN_AUDIT_IDS_SQL = f"""
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM audit_log)
         + row_number() OVER (ORDER BY received_at, request_id) AS id,
       received_at AS timestamp
FROM ({_REASONED}) r WHERE reason IS NULL
"""

_DERIVED = """
, total_fwd_packets::DOUBLE / (total_fwd_packets + total_backward_packets + 1e-9) AS fwd_bwd_ratio
, total_length_of_fwd_packets::DOUBLE
    / (total_length_of_fwd_packets + total_length_of_bwd_packets + 1e-9) AS fwd_bytes_ratio
, (total_fwd_packets + total_backward_packets)::DOUBLE / (flow_duration + 1e-9) AS pkt_rate
"""

_VALUES = ", ".join(f"{{'k': '{n}', 'v': {n}::DOUBLE}}" for n in _FEATURE_NAMES)

SCORE_FLOWS_SQL = f"""
WITH RECURSIVE
c AS (SELECT row_number() OVER () AS rid, * {_DERIVED} FROM ({_CLEAN}) x),
fv AS (SELECT u.rid, mf.position AS feature_idx, u.kv.v AS value
       FROM (SELECT rid, unnest([{_VALUES}]) AS kv FROM c) u
       JOIN model_features mf ON mf.model_version = '1.0.0' AND mf.feature_name = u.kv.k),
n AS (SELECT * FROM tree_nodes WHERE model_version = '1.0.0'),
walk(rid, tree_id, class_idx, node_id) AS (
  SELECT c.rid, t.tree_id, t.class_idx, 0 FROM c, (SELECT DISTINCT tree_id, class_idx FROM n) t
  UNION ALL
  SELECT w.rid, w.tree_id, w.class_idx,
         CASE WHEN fv.value <= n.threshold THEN n."left" ELSE n."right" END
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN fv ON fv.rid = w.rid AND fv.feature_idx = n.feature_idx
  WHERE n.feature_idx IS NOT NULL AND w.node_id IS NOT NULL),
leaf AS (SELECT w.rid, w.class_idx, sum(coalesce(n.value, 0.0)) AS margin
         FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
         WHERE n.feature_idx IS NULL GROUP BY w.rid, w.class_idx),
m AS (SELECT c.rid, k.class_idx, coalesce(leaf.margin, 0.0) AS margin
      FROM c CROSS JOIN (SELECT DISTINCT class_idx FROM n) k
      LEFT JOIN leaf ON leaf.rid = c.rid AND leaf.class_idx = k.class_idx),
s AS (SELECT rid, arg_max(class_idx, margin * 1e6 - class_idx) AS best,
             1.0 / sum(exp(margin - (SELECT max(margin) FROM m m2 WHERE m2.rid = m.rid))) AS confidence
      FROM m GROUP BY rid),
names AS (SELECT DISTINCT class_idx, class_name FROM n)
SELECT c.flow_id, c.source_ip, c.timestamp, c.label, names.class_name AS prediction, s.confidence
FROM c JOIN s ON s.rid = c.rid JOIN names ON names.class_idx = s.best
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, reason, count(*) AS requests,
       count(DISTINCT substr(sha256(source_ip), 1, 16)) AS sources
FROM ({_REASONED}) r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

MODEL_BUNDLE_SQL = """
SELECT n.model_version,
       (SELECT list(feature_name ORDER BY position) FROM model_features f
        WHERE f.model_version = n.model_version) AS feature_names,
       (SELECT list(class_name ORDER BY class_idx)
        FROM (SELECT DISTINCT class_idx, class_name FROM tree_nodes t
              WHERE t.model_version = n.model_version) c) AS class_names,
       count(DISTINCT tree_id) AS n_trees, count(*) AS n_nodes,
       count(*) FILTER (WHERE feature_idx IS NULL) AS n_leaves
FROM tree_nodes n GROUP BY n.model_version
"""
