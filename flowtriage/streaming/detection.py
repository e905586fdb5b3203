"""Continuous detection: requests are scored, explained, enriched and
audited as they arrive.

* Redelivered requests are dropped with streaming ``dropDuplicates`` on the
  request id; its state lives in the checkpoint, so a copy arriving in a
  later micro-batch, or after a restart, is neither scored nor audited
  again.  There is no watermark: late requests are processed, never
  dropped.  The state holds one key per distinct request; for very large
  feeds use the RocksDB state store provider
  (``spark.sql.streaming.stateStore.providerClass``).
* Each micro-batch runs the batch detection chain in ``foreachBatch`` and
  writes its detections and audit records to folders of its own with
  overwrite, so a replayed epoch replaces its own output.
* A micro-batch reads only itself: uniqueness comes from the state, and the
  next audit id from a small record of the last epoch.  No earlier output is listed or read.
* ``dedup_horizon`` (for example ``"2 days"``) bounds the state with a
  watermark on ``received_at`` for feeds whose redeliveries are known to
  arrive within that time; requests later than the watermark are then
  dropped, so it is off by default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowtriage.operators import narrative
from flowtriage.operators import requests as req
from flowtriage.plans import detection
from flowtriage.session import run_folder
from flowtriage.sources.audit_store import AuditStore
from flowtriage.sources.tables import read_table, table_path


# Input of one micro-batch.  Each has a fixed cost, so many small files are taken together.
MICRO_BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``data_dir`` (a folder of files,
    or a single file read through a name filter on its folder).

    A micro-batch takes ``MICRO_BATCH_BYTES``, or ``max_files_per_trigger`` files when given."""
    path = table_path(data_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_dir = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def start_detection_stream(spark: SparkSession, requests: DataFrame, model, work_dir: str,
                           existing_log: DataFrame | None = None,
                           factory=narrative.TemplateNarrator, available_now: bool = True,
                           dedup_horizon: str | None = None):
    """Start the streaming query; returns the ``StreamingQuery``.

    Detections go to ``work_dir/results``, audit records to
    ``work_dir/audit``, progress to ``work_dir/checkpoint``.
    """
    store = AuditStore(spark, os.path.join(work_dir, "audit"))
    results = os.path.join(work_dir, "results")

    def process(batch: DataFrame, epoch: int) -> None:
        name = f"s{epoch:012d}"
        parsed = req.parse_requests(batch, dedup=False)
        detection.run_detection(spark, model, parsed, results, store, name, existing_log, factory,
                                check_history=False)

    if dedup_horizon:
        unique = (requests.withWatermark("received_at", dedup_horizon)
                  .dropDuplicatesWithinWatermark(["request_id"]))
    else:
        unique = requests.dropDuplicates(["request_id"])
    writer = (unique.writeStream
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="3 seconds")
    return writer.start()


def detect_requests_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request table through detection until it is drained and
    return the detections written (one row per distinct request)."""
    work = work_dir or run_folder(spark, "detection_stream")
    model = detection.load_model(spark, data_dir)
    stream = table_stream(spark, data_dir, "detection_requests", max_files_per_trigger)
    query = start_detection_stream(spark, stream, model, work,
                                   existing_log=read_table(spark, data_dir, "audit_log"))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(work, "results")).select(*detection.RESULT_COLUMNS)
