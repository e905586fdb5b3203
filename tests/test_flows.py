import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows

from flowtriage.operators import context
from flowtriage.plans import flows

CASES = [
    ("dedup_flows", flows.DEDUP_FLOWS_SQL),
    ("drop_non_finite", flows.DROP_NON_FINITE_SQL),
    ("normalize_labels", flows.NORMALIZE_LABELS_SQL),
    ("clean_flows", flows.CLEAN_FLOWS_SQL),
    ("cleaning_report", flows.CLEANING_REPORT_SQL),
    ("label_distribution", flows.LABEL_DISTRIBUTION_SQL),
    ("drop_identifiers", flows.DROP_IDENTIFIERS_SQL),
    ("fwd_bwd_ratio", flows.FWD_BWD_RATIO_SQL),
    ("fwd_bytes_ratio", flows.FWD_BYTES_RATIO_SQL),
    ("pkt_rate", flows.PKT_RATE_SQL),
    ("map_technique", flows.MAP_TECHNIQUE_SQL),
    ("map_technique_fallback", flows.MAP_TECHNIQUE_FALLBACK_SQL),
    ("technique_source_summary", flows.TECHNIQUE_SOURCE_SUMMARY_SQL),
    ("source_context_features", flows.SOURCE_CONTEXT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flow_jobs_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    df = getattr(flows, name)(spark, data_dir)
    assert_same_rows(df, sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_with_report_matches_both_queries(spark, data_root, folder):
    from flowtriage.operators import cleaning
    data_dir = os.path.join(data_root, folder)
    clean, report = cleaning.clean_with_report(flows.flows(spark, data_dir))
    assert_same_rows(clean, flows.CLEAN_FLOWS_SQL, data_dir)
    assert_same_rows(report, flows.CLEANING_REPORT_SQL, data_dir)


def test_source_context_at_the_edges_of_the_hour(spark):
    times = ["3/3/2026 9:00", "3/3/2026 10:00", "03/03/2026 10:00:00", "3/3/2026 10:00:01", "4/3/2026 0:30",
             "3/3/2026 23:30:00", "31/2/2026 9:00", "3/3/2026 24:00", "2026-03-03 09:00", "3/3/2026 9:60"]
    rows = [("s", t, f"h{i % 2}", i) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "source_ip string, timestamp string, destination_ip string, destination_port long")
    got = {r.timestamp: (r.source_flows, r.source_hosts, r.source_ports) for r in context.source_context(df).collect()}
    assert got == dict(zip(times, [(1, 1, 1), (3, 2, 3), (3, 2, 3), (3, 2, 3), (2, 2, 2), (1, 1, 1)] + [(None,) * 3] * 4))


def test_source_context_works_out_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(address):
        seen.add(1)
        return address

    df = spark.createDataFrame([(f"s{i % 3}", "3/3/2026 9:00", "h", i) for i in range(30)],
                               "source_ip string, timestamp string, destination_ip string, destination_port long")
    assert context.source_context(df.withColumn("source_ip", counted("source_ip"))).count() == 30
    assert seen.value == 30
