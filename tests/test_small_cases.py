"""Small hand-made cases for the column helpers and lookups."""

import pytest
from pyspark.sql import functions as F

from flowtriage.functions import pseudonymize_ip, severity
from flowtriage.operators import attributions, features, intel
from flowtriage.operators.cleaning import consolidate_label


def _one(spark, rows, schema, col):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_catalog_lookup(spark):
    labels = ["DDoS", "PortScan", "Bot", "FTP-Patator", "SSH-Patator", "Web Attack",
              "Infiltration", "Heartbleed", "BENIGN"]
    df = intel.map_technique(spark.createDataFrame([(l,) for l in labels], "label string"))
    got = {r.label: (r.technique_id, r.tactic, r.url) for r in df.collect()}
    assert got["DDoS"] == ("T1498", "Impact", "https://attack.mitre.org/techniques/T1498/")
    assert got["SSH-Patator"][2] == "https://attack.mitre.org/techniques/T1110/001/"
    assert got["BENIGN"] == (None, None, None)
    assert all(got[l][0] for l in labels[:-1])


def test_fallback_lookup(spark):
    raw = ["ddos-lite", "robots", "Bot PortScan", "DoS Hulk", "benign", " DDoS"]
    df = intel.map_technique_fallback(spark.createDataFrame([(l,) for l in raw], "label string"))
    got = {r.label: r.technique_id for r in df.collect()}
    assert got == {"ddos-lite": "T1498", "robots": "T1071", "Bot PortScan": "T1046",
                   "DoS Hulk": None, "benign": None, " DDoS": "T1498"}


def test_label_consolidation(spark):
    # Made-up padded labels, including a tab, a no-break space and a separator.
    raw = ["\tDoS Hulk ", " Web Attack ï¿½ XSS", "ddos", None, "\x1cBot"]
    got = _one(spark, [(l,) for l in raw], "label string", consolidate_label(F.col("label")))
    assert got == ["DDoS", "Web Attack", "ddos", None, "Bot"]


def test_pseudonym_length(spark):
    got = _one(spark, [("10.0.0.1",)], "ip string", pseudonymize_ip(F.col("ip")))
    assert len(got[0]) == 16 and all(c in "0123456789abcdef" for c in got[0])


def test_severity_tiers(spark):
    rows = [("DDoS", 0.9), ("DDoS", 0.91), ("BENIGN", 0.99)]
    got = _one(spark, rows, "prediction string, confidence double",
               severity(F.col("prediction"), F.col("confidence")))
    assert got == ["medium", "high", None]


def test_ratios_never_fail_on_zero(spark):
    df = spark.createDataFrame([(0, 0, 0, 0, 5), (2, 1, 0, 0, 0)],
                               "total_fwd_packets long, total_backward_packets long, "
                               "total_length_of_fwd_packets long, total_length_of_bwd_packets long, "
                               "flow_duration long")
    out = features.add_derived_features(df).collect()
    assert out[0].fwd_bwd_ratio == 0.0 and out[0].fwd_bytes_ratio == 0.0
    assert out[1].pkt_rate == pytest.approx(3e9)


def test_top_attributions_rank_and_round(spark):
    df = spark.createDataFrame([([1.0, -1.0, 0.0, 2.0, 0.000151],)], "v array<double>")
    top = df.select(attributions.top_attributions(F.col("v"), ["a", "b", "c", "d", "e"], k=3)
                    .alias("t")).first().t
    assert [t.feature for t in top] == ["d", "b", "a"]
    one = df.select(attributions.round_like_python(F.lit(0.00015), 4).alias("r")).first().r
    assert one == round(0.00015, 4)


def test_formatted_lines_contain_feature_names(spark):
    df = spark.createDataFrame([('[{"feature": "idle_mean", "shap_value": -0.75}]',)], "t string")
    text = df.select(attributions.format_attribution_lines(F.col("t"))).first()[0]
    assert text == "  - idle_mean: SHAP value -0.75"


def test_hours_are_utc_whatever_the_session_zone(spark):
    from flowtriage.functions import utc_hour
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2026-03-09T10:45:00+00:00",)], "t string")
        got = df.select(F.unix_seconds(utc_hour(F.col("t").try_cast("timestamp")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got % 3600 == 0
    assert got == 1773050400
