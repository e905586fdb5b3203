import os

import pytest
from pyspark.sql import functions as F

from flowtriage.operators import audit as audit_ops, features, trees
from flowtriage.plans import captures, detection, triage
from flowtriage.session import run_folder
from flowtriage.sources.audit_store import AuditStore
from flowtriage.sources.tables import read_table
from tests.helpers import normalise

KEY = ["file_name", "line_no"]


@pytest.fixture(scope="module")
def triaged(spark, sf01):
    work = run_folder(spark, "triage-test")
    return work, triage.triage_captures(spark, sf01, work).cache()


def test_each_line_has_a_row_and_each_scored_flow_a_record(spark, sf01, triaged):
    work, out = triaged
    parsed = captures.read_flow_csv(spark, sf01)
    assert out.columns == triage.RESULT_COLUMNS
    assert normalise(out.select(*KEY).collect()) == normalise(parsed.select(*KEY).collect())
    scored = out.where("scored")
    audit = AuditStore(spark, os.path.join(work, "audit"), triage.LINE_KEY).read()
    assert scored.count() == audit.count() == audit.join(scored, [*KEY, "ip_hash", "prediction"]).count() > 0
    ids = [r.id for r in audit.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert audit_ops.audit_privacy_check(audit.drop("date", "batch", *KEY)).collect() == []
    aside = spark.read.parquet(os.path.join(work, "unscored"))
    assert aside.count() == out.where("not scored").count() > 0
    assert aside.where(~F.col("reason").startswith("missing or not finite: ")).count() == 0
    nulls = out.where("not scored").drop(*KEY, "ip_hash", "scored").collect()
    assert all(v is None for r in nulls for v in r)


def test_clean_flows_score_as_in_the_scoring_job(spark, sf01, triaged):
    """Lines that hold every measure get the prediction that the same flow gets from its table."""
    model = detection.load_model(spark, sf01)
    path = run_folder(spark, "triage-flows")
    captures.read_flow_csv(spark, sf01).dropna().write.parquet(path)
    parsed = spark.read.parquet(path)
    want = trees.score_columns(model, features.add_derived_features(parsed)).select(
        *KEY, F.col("prediction").alias("p"), F.col("confidence").alias("c"))
    want.write.parquet(path + "-scored")
    want = spark.read.parquet(path + "-scored")
    both = triaged[1].where("scored").join(want, KEY)
    assert both.count() > 0 and both.where("prediction != p or abs(confidence - c) > 1e-12").count() == 0


def test_labels_play_no_part(spark, sf01, triaged):
    lines = read_table(spark, sf01, "flow_csv")
    emptied = lines.withColumn("line", F.when((F.col("line_no") > 1) & (F.col("line") != ""), F.regexp_replace(
        "line", "[^,]*$", "")).otherwise(F.col("line")))
    model = detection.load_model(spark, sf01)
    again = triage.triage_flows(model, emptied).select(*triage.RESULT_COLUMNS)
    last = lines.where("line_no = 1 and trim(line) like '%Label'").select("file_name")
    only = lambda df: normalise([tuple(r) for r in df.join(last, "file_name", "left_semi").collect()])
    assert only(again) == only(triaged[1]) and only(again)


def test_a_feature_whose_column_is_absent_counts_zero(spark, sf001):
    model = detection.load_model(spark, sf001)
    # Made-up capture: two columns only, one value unreadable.
    lines = spark.createDataFrame([("f.csv", 1, "Source IP, Flow Duration"), ("f.csv", 2, "10.0.0.1,5"),
                                   ("f.csv", 3, ",NaN")], "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in triage.triage_flows(model, lines).collect()}
    assert rows[2].scored and len(rows[2].top_features) == 5
    assert not rows[3].scored and rows[3].unusable == ["flow_duration"] and rows[3].top_features is None
