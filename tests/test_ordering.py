import os

from pyspark.sql import Window, functions as F

from flowtriage.operators import audit as audit_ops
from flowtriage.operators.ordering import number_rows
from flowtriage.plans import audit
from tests.helpers import duck


def test_numbering_is_gap_free_and_ordered_under_a_hot_key(spark):
    # Made-up rows: a third of them share the leading sort key.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, u long").repartition(5)
    got = number_rows(df, [F.col("k").asc(), F.col("u").desc()], "n", start=11,
                      num_partitions=7).collect()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert [(r.k, r.u) for r in sorted(got, key=lambda r: r.n)] == want
    assert sorted(r.n for r in got) == list(range(11, 11 + len(rows)))


def test_recent_audit_without_limit_ranks_every_record(spark, odd):
    log = audit.audit_log(spark, odd)
    ranked = audit_ops.recent_audit(log, limit=-1)
    got = [(r["rank"], r.id) for r in ranked.collect()]
    want = duck(odd).execute(
        'SELECT row_number() OVER (ORDER BY CAST("timestamp" AS TIMESTAMPTZ) DESC, id DESC), id '
        "FROM audit_log").fetchall()
    assert sorted(got) == sorted(want)


def test_large_limits_use_the_distributed_ranking(spark, odd, monkeypatch):
    log = audit.audit_log(spark, odd)
    small = {(r["rank"], r.id) for r in audit_ops.recent_audit(log, limit=150).collect()}
    monkeypatch.setattr(audit_ops, "SINGLE_TASK_TOP_K", 10)
    large = {(r["rank"], r.id) for r in audit_ops.recent_audit(log, limit=150).collect()}
    assert small == large and len(small) == 150
