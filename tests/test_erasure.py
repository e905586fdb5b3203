import os

import pytest
from pyspark.sql import functions as F

from flowtriage.functions.privacy import pseudonymize_ip
from flowtriage.plans import detection, erasure
from flowtriage.session import run_folder
from flowtriage.sources.audit_store import AuditStore
from flowtriage.sources.tables import read_table
from tests.helpers import assert_same_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(erasure.erase_source_address(spark, data_dir), erasure.ERASE_SOURCE_ADDRESS_SQL, data_dir)


def test_only_the_address_itself_goes(spark):
    # Made-up bodies, one of them cut off on purpose.
    bodies = ['{"source_ip": "10.0.0.7"}', '{"source_ip": "10.0.0.71"}', '{"source_ip": "110.0.0.7"}', 'x 10.0.0.7',
              '{"source_ip": "10x0.0.7"}', '10.0.0.7.', None, '{"source_ip": "10.0.0.71"}']
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    log = spark.createDataFrame([(1, "10.0.0.7"), (2, "10.0.0.71"), (3, None), (9, "10.0.0.7")], "id long, ip string").select(
        "id", pseudonymize_ip(F.col("ip")).alias("ip_hash"))
    out = run_folder(spark, "erasure-test")
    got = {r.table_name: tuple(r)[1:] for r in erasure.erase_address(requests, log, "10.0.0.7", out).collect()}
    assert got == {"detection_requests": (8, 3, 5), "audit_log": (4, 2, 2)}
    left = read_table(spark, out, "detection_requests")
    assert sorted(r.request_id for r in left.collect()) == [1, 2, 4, 6, 7]
    assert sorted(r.id for r in read_table(spark, out, "audit_log").collect()) == [2, 3]
    store, later = AuditStore(spark, os.path.join(out, "audit")), run_folder(spark, "erasure-test")
    again = erasure.erase_address(left, read_table(spark, out, "audit_log"), "10.0.0.7", later, last_id=store.last_id("again"))
    assert {r.rows_erased for r in again.collect()} == {0}
    assert AuditStore(spark, os.path.join(later, "audit")).last_id("next") == 9


def test_erased_ids_are_not_given_again(spark, sf001):
    log = read_table(spark, sf001, "audit_log")
    last = log.orderBy(F.desc("id")).first()
    requests = read_table(spark, sf001, "detection_requests")
    log = log.withColumn("ip_hash", F.when(F.col("id") == last.id, pseudonymize_ip(F.lit("10.0.0.7"))).otherwise(F.col("ip_hash")))
    out = run_folder(spark, "erasure-test")
    erasure.erase_address(requests, log, "10.0.0.7", out)
    left = read_table(spark, out, "audit_log")
    assert normalise([tuple(r) for r in left.collect()]) == normalise([tuple(r) for r in log.where(F.col("id") != last.id).collect()])
    store = AuditStore(spark, os.path.join(out, "audit"))
    detection.run_detection(spark, detection.load_model(spark, sf001), detection.parsed_requests(spark, sf001).limit(20),
                            os.path.join(out, "results"), store, "next", existing_log=left, factory=None)
    assert store.read().agg(F.min("id")).first()[0] == last.id + 1
