"""Triage of new capture files: every flow scored, explained and audited, labelled or not.

Analysts run this on captures nobody has labelled yet.  Flows are scored straight from
the parsed lines, without the cleaning that training data gets, so that each line of a file has
its row in the result.  Flows that can't be scored are set aside with the reason.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowtriage.functions.privacy import pseudonymize_ip
from flowtriage.operators import attributions, features, intel, shap, trees
from flowtriage.operators.ordering import number_rows
from flowtriage.plans.detection import load_model, max_audit_id
from flowtriage.schema import DERIVED_FEATURES
from flowtriage.session import run_folder
from flowtriage.sources import capture_csv
from flowtriage.sources.audit_store import AuditStore
from flowtriage.sources.tables import read_table

LINE_KEY = (T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()))
RESULT_COLUMNS = ["file_name", "line_no", "ip_hash", "scored", "prediction", "confidence", "top_features",
                  "technique_id", "tactic"]
UNKNOWN_SOURCE = "0.0.0.0"


def unusable_measures(measures: list[str]) -> Column:
    """Measures that the row's file has, but that are missing or not finite in the row."""
    bad = [F.when(~F.array_contains("absent", name) & (F.col(name).isNull() | F.col(name).cast("double").isin(
        float("nan"), float("inf"), float("-inf"))), name) for name in measures]
    return F.array_compact(F.array(*bad))


def model_inputs(parsed: DataFrame, names: list[str]) -> DataFrame:
    """Capture rows with the features ``names``; those that need a column the file lacks are 0.

    Adds ``unusable``, the measures that keep a row from being scored.
    """
    measures = [n for n in names if n not in DERIVED_FEATURES]
    rows = parsed.withColumn("unusable", unusable_measures(measures))
    ratios = {name: F.when(F.arrays_overlap("absent", F.array(*map(F.lit, needs))), 0.0).otherwise(ratio(rows))
              for name, ratio, needs in features.DERIVED}
    rows = rows.withColumns(ratios)
    return rows.withColumns({n: F.when(F.array_contains("absent", n), 0.0).otherwise(F.col(n).cast("double"))
                             for n in measures})


def triage_flows(model: trees.TreeEnsemble | trees.GroupedEnsemble, lines: DataFrame) -> DataFrame:
    """One row per data line: ``RESULT_COLUMNS`` and ``unusable``."""
    names = list(model.feature_names)
    rows = model_inputs(capture_csv.read_flow_csv(lines, absent="absent"), names).select(
        "file_name", "line_no", pseudonymize_ip(F.coalesce("source_ip", F.lit(UNKNOWN_SOURCE))).alias("ip_hash"),
        "unusable", *names)
    scored = F.size("unusable") == 0
    found = trees.score_columns(model, rows).withColumns(
        {c: F.when(scored, F.col(c)) for c in ("__class_idx", "prediction", "confidence")})
    explained = shap.explain(model, found, keep=["file_name", "line_no", "ip_hash", "unusable", "prediction",
                                                 "confidence", "__class_idx"])
    technique = intel.technique_for(F.col("prediction"))
    return explained.select(
        "file_name", "line_no", "ip_hash", scored.alias("scored"), "prediction", "confidence",
        F.when(scored, attributions.top_attributions(F.col("shap_values"), names)).alias("top_features"),
        technique["technique_id"].alias("technique_id"), technique["tactic"].alias("tactic"), "unusable")


def triage_captures(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Triage the capture lines of ``data_dir`` with its exported model.

    Writes three tables below ``work_dir``: ``results`` with a row for each line, ``audit`` with a record for
    each scored flow, and ``unscored`` with the flows set aside and the measures at fault.  Addresses are
    pseudonyms in all of them.
    """
    work = work_dir or run_folder(spark, "triage")
    batch = uuid.uuid4().hex
    model = load_model(spark, data_dir)
    path = os.path.join(work, "results", f"batch={batch}")
    triage_flows(model, read_table(spark, data_dir, "flow_csv")).write.parquet(path)
    results = spark.read.parquet(path)
    (results.where(~F.col("scored")).select("file_name", "line_no", "ip_hash", F.concat(
        F.lit("missing or not finite: "), F.array_join("unusable", ", ")).alias("reason"))
     .write.parquet(os.path.join(work, "unscored", f"batch={batch}")))
    store = AuditStore(spark, os.path.join(work, "audit"), LINE_KEY)
    start = store.last_id(batch) or 0
    numbered = number_rows(results.where("scored"), [F.col("file_name").asc(), F.col("line_no").asc()], "id", start + 1)
    store.append(numbered.withColumns({
        "timestamp": F.current_timestamp(), "model_version": F.lit(model.model_version),
        "top_features": attributions.attributions_to_json(F.col("top_features"))}), batch)
    store.note(batch, start, max(start, max_audit_id(store.batch(batch))))
    return results.select(*RESULT_COLUMNS)
