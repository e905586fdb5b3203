import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window, functions as F

from flowtriage.operators import audit as audit_ops
from flowtriage.plans import audit, detection
from flowtriage.session import run_folder
from flowtriage.sources.audit_store import AuditStore
from flowtriage.sources.tables import read_table
from flowtriage.streaming import detection as stream_detection, monitoring
from tests.helpers import assert_same_rows, normalise


def _write_chunks(df, folder, n):
    """Write a table as ``n`` files, one per chunk of request ids, in table order."""
    ranked = df.withColumn("__k", F.ntile(n).over(Window.orderBy(F.monotonically_increasing_id())))
    for k in range(1, n + 1):
        ranked.where(F.col("__k") == k).drop("__k").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{k:03d}"))


def test_detection_stream_equals_batch(spark, odd):
    work = run_folder(spark, "stream-test")
    raw = read_table(spark, odd, "detection_requests")
    # Redeliveries land in other micro-batches: the table is split into files.
    source = os.path.join(work, "source")
    _write_chunks(raw, source, 4)
    model = detection.load_model(spark, odd)
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)
    existing = read_table(spark, odd, "audit_log")
    q = stream_detection.start_detection_stream(spark, stream, model, os.path.join(work, "out"),
                                                existing_log=existing)
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(work, "out", "results")).select(*detection.RESULT_COLUMNS)
    want = detection.detect_requests_batch(spark, odd)
    key = lambda df: normalise([tuple(r) for r in df.drop("narrative").collect()])
    assert key(got) == key(want)
    audited = AuditStore(spark, os.path.join(work, "out", "audit")).read()
    valid = want.where("error IS NULL").count()
    assert audited.count() == valid
    assert audited.select("request_id").distinct().count() == valid
    start = existing.agg(F.max("id")).first()[0] or 0
    assert sorted(r.id for r in audited.select("id").collect()) == list(range(start + 1, start + 1 + valid))
    # Restarting on the same checkpoint with nothing new adds nothing.
    q = stream_detection.start_detection_stream(spark, stream, model, os.path.join(work, "out"),
                                                existing_log=existing)
    q.awaitTermination()
    assert audited.count() == valid


def test_monitor_stream_equals_snapshot(spark, odd):
    work = run_folder(spark, "monitor-test")
    log = read_table(spark, odd, "audit_log")
    source = os.path.join(work, "source")
    _write_chunks(log, source, 5)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)
    monitoring.start_monitor_stream(spark, stream, os.path.join(work, "out")).awaitTermination()
    got = monitoring.latest_figures(spark, os.path.join(work, "out"), log.limit(0))
    assert_same_rows(got, audit.DASHBOARD_SNAPSHOT_SQL, odd)
    # Only the current snapshot and the one before it are left.
    for output in monitoring.OUTPUTS:
        assert len(os.listdir(os.path.join(work, "out", output).removeprefix("file:"))) == 2


def test_stream_jobs_on_table(spark, sf001):
    assert monitoring.monitor_audit_stream(spark, sf001).count() == 1
    out = stream_detection.detect_requests_stream(spark, sf001)
    assert out.count() == out.select("request_id").distinct().count()


def test_monitor_stream_writes_feed_and_latest(spark, sf001):
    work = run_folder(spark, "monitor-feed")
    monitoring.monitor_audit_stream(spark, sf001, work_dir=work).collect()
    epoch = monitoring.current_epoch(spark, work)
    feed = spark.read.parquet(monitoring.epoch_folder(work, "feed", epoch))
    assert feed.count() > 0 and feed.where("prediction = 'BENIGN'").count() == 0
    assert spark.read.parquet(monitoring.epoch_folder(work, "latest", epoch)).count() == 1


def test_stream_stopped_between_its_writes_audits_each_request_once(spark, odd, monkeypatch):
    work = run_folder(spark, "stream-crash")
    raw = read_table(spark, odd, "detection_requests")
    source = os.path.join(work, "source")
    _write_chunks(raw, source, 3)
    model = detection.load_model(spark, odd)
    out = os.path.join(work, "out")

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(source)
        stream_detection.start_detection_stream(spark, stream, model, out).awaitTermination()

    append, note = AuditStore.append, AuditStore.note
    for step, failing in (("append", append), ("note", note)):
        def fail(self, *args, step=step):
            if args[-1 if step == "append" else 0] == "s000000000001":
                raise RuntimeError("stopped for the test")
            return failing(self, *args)
        monkeypatch.setattr(AuditStore, step, fail)
        with pytest.raises(StreamingQueryException):
            run()
        monkeypatch.undo()
    run()
    ids = [(r.id, r.request_id) for r in AuditStore(spark, os.path.join(out, "audit")).read().collect()]
    valid = detection.valid_requests(spark, odd).count()
    assert len({i for i, _ in ids}) == len({r for _, r in ids}) == len(ids) == valid
    assert sorted(i for i, _ in ids) == list(range(1, valid + 1))
