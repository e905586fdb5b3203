"""Live monitoring: the dashboard figures kept current as audit records
stream in.

The only state is a snapshot of the 200 newest records.  Each micro-batch
takes its own newest 200 (a distributed top-k), merges them with the
previous snapshot (at most 400 rows), keeps the newest 200 and writes them
as ``snapshot/batch=<epoch>``, then writes the figures, the threat feed and
the latest threat computed from that snapshot as ``figures/``, ``feed/``
and ``latest/batch=<epoch>``.  A record arriving after newer ones
still lands in the right place, because the merge orders by the time the
record denotes, not by arrival.

``current.json`` names the epoch to show and the one before it.  A restart goes on from
there, and a replayed epoch starts from the one before and overwrites its own folders.
Folders of older epochs that the running query wrote are deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowtriage.operators import audit as ops
from flowtriage.session import run_folder
from flowtriage.sources import state_record
from flowtriage.sources.tables import read_table
from flowtriage.streaming.detection import table_stream

OUTPUTS = ("snapshot", "figures", "feed", "latest")


def epoch_folder(work_dir: str, output: str, epoch: int) -> str:
    return os.path.join(work_dir, output, f"batch={epoch}")


def current_epoch(spark: SparkSession, work_dir: str) -> int | None:
    """The epoch whose outputs are to be shown, or None before any."""
    record = state_record.read_record(spark, os.path.join(work_dir, "current.json"))
    return record and record["epoch"]


def start_monitor_stream(spark: SparkSession, audit_stream: DataFrame, work_dir: str,
                         window: int = ops.WINDOW_SIZE, available_now: bool = True):
    """Start the monitoring query; returns the ``StreamingQuery``."""
    pointer = os.path.join(work_dir, "current.json")
    columns = audit_stream.columns
    written: list[int] = []  # epochs of this query whose folders still exist

    def process(batch: DataFrame, epoch: int) -> None:
        newest = ops.newest(batch, window).select(*columns)
        record = state_record.read_record(spark, pointer) or {"epoch": None, "before": None}
        before = record["before"] if record["epoch"] == epoch else record["epoch"]
        if before is not None:
            prev = spark.read.parquet(epoch_folder(work_dir, "snapshot", before))
            newest = ops.newest(prev.unionByName(newest), window).select(*columns)
        newest.write.mode("overwrite").parquet(epoch_folder(work_dir, "snapshot", epoch))
        snapshot = spark.read.parquet(epoch_folder(work_dir, "snapshot", epoch))
        for output, rows in (("figures", ops.dashboard_snapshot(snapshot)), ("feed", ops.threat_feed(snapshot)),
                             ("latest", ops.latest_threat(snapshot))):
            rows.write.mode("overwrite").parquet(epoch_folder(work_dir, output, epoch))
        state_record.write_record(spark, pointer, {"epoch": epoch, "before": before})
        written.append(epoch)
        for old in [e for e in written if e not in (epoch, before)]:
            for output in OUTPUTS:
                folder = spark._jvm.org.apache.hadoop.fs.Path(epoch_folder(work_dir, output, old))
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            written.remove(old)

    writer = (audit_stream.writeStream
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="3 seconds")
    return writer.start()


def latest_figures(spark: SparkSession, work_dir: str, empty_audit: DataFrame) -> DataFrame:
    """Figures of the newest processed epoch (those of an empty log before any)."""
    epoch = current_epoch(spark, work_dir)
    if epoch is None:
        return ops.dashboard_snapshot(empty_audit)
    return spark.read.parquet(epoch_folder(work_dir, "figures", epoch))


def monitor_audit_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the audit table through the monitor until it is drained and
    return the current figures."""
    work = work_dir or run_folder(spark, "monitor_stream")
    stream = table_stream(spark, data_dir, "audit_log", max_files_per_trigger)
    start_monitor_stream(spark, stream, work).awaitTermination()
    empty = read_table(spark, data_dir, "audit_log").limit(0)
    return latest_figures(spark, work, empty)
