"""One clean flow table, kept current while capture lines keep arriving.

A line can be read only when its file's header is known, and either may come first.  Each
micro-batch therefore

1. notes the headers that are new, and sets lines aside whose header is still missing;
2. parses its other lines, and earlier ones whose header has just come;
3. cleans them and adds the rows that the table does not hold yet.

Equal rows have equal timestamps, so only the stored rows of the same capture days are
compared.  Every micro-batch writes to folders of its own and a repeated one replaces its own
output, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowtriage.functions.timecols import flow_second
from flowtriage.operators import cleaning
from flowtriage.schema import LABEL
from flowtriage.session import run_folder
from flowtriage.sources import capture_csv, state_record
from flowtriage.streaming.detection import table_stream

log = logging.getLogger("flowtriage")

LINE_FIELDS = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
               T.StructField("line", T.StringType())]
ROW_FIELDS = [T.StructField(name, kind) for name, kind in capture_csv.CAPTURE_FIELDS]
COLUMNS = [f.name for f in ROW_FIELDS]


def capture_day(timestamp: Column) -> Column:
    """The day a flow was captured, as text; ``none`` for unreadable times."""
    day = F.date_from_unix_date(F.floor(flow_second(timestamp) / 86400).cast("int"))
    return F.coalesce(day.cast("string"), F.lit("none"))


class FlowTable:
    """The clean flow table below ``path``, with the headers and waiting lines of its captures.

    Rows are stored as parsed and get their consolidated label when read, because rows
    that become equal only then all stay.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows, self.headers, self.waiting = (os.path.join(path, n) for n in ("rows", "headers", "waiting"))

    def _earlier(self, root: str, fields: list[T.StructField], epoch: int, paths: list[str] | None = None) -> DataFrame:
        schema = T.StructType([*fields, T.StructField("epoch", T.LongType())])
        paths = [p for p in (paths or [root]) if state_record.exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).where(F.col("epoch") < epoch)

    def _write(self, lines: DataFrame, root: str, epoch: int) -> DataFrame:
        path = os.path.join(root, f"epoch={epoch}")
        lines.select(*[F.col(f.name).cast(f.dataType) for f in LINE_FIELDS]).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(T.StructType(LINE_FIELDS)).parquet(path)

    def read(self) -> DataFrame:
        """All clean rows so far."""
        stored = self._earlier(self.rows, ROW_FIELDS, 1 << 62).select(*COLUMNS)
        return cleaning.normalize_labels(stored, LABEL)

    def readable_lines(self, lines: DataFrame, epoch: int) -> DataFrame:
        """Lines with their headers that can be parsed now; the others are set aside."""
        known = self._earlier(self.headers, LINE_FIELDS, epoch).drop("epoch")
        header = F.col("line_no") == 1
        fresh = self._write(lines.where(header).dropDuplicates(["file_name"]).join(known, "file_name", "left_anti"),
                            self.headers, epoch)
        headers = known.union(fresh)
        data = lines.where(~header)
        self._write(data.join(headers, "file_name", "left_anti"), self.waiting, epoch)
        ready = data.select(*[f.name for f in LINE_FIELDS]).join(headers, "file_name", "left_semi")
        if not fresh.isEmpty():
            ready = ready.union(self._earlier(self.waiting, LINE_FIELDS, epoch).drop("epoch").join(fresh, "file_name", "left_semi"))
        return ready.union(headers.join(ready, "file_name", "left_semi"))

    def add(self, lines: DataFrame, epoch: int) -> None:
        """Add the clean new rows of a micro-batch of capture lines."""
        lines = self.readable_lines(lines, epoch)
        if lines.isEmpty():
            return
        parsed = capture_csv.read_flow_csv(lines).select(*COLUMNS)
        clean, report = cleaning.distinct_finite_rows(parsed)
        clean = clean.withColumn("day", capture_day(F.col("timestamp")))
        # As many rows as the micro-batch has capture days.
        days = [r.day for r in clean.select("day").distinct().collect()]
        stored = self._earlier(self.rows, ROW_FIELDS, epoch, [os.path.join(self.rows, f"day={d}") for d in days])
        new = clean.join(stored.select(*COLUMNS), COLUMNS, "left_anti")
        (new.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "epoch").parquet(self.rows))
        counts = report.first()
        added = self._added(epoch, days)
        log.info("micro-batch %d: rows in %d, duplicates removed %d, non-finite rows removed %d, rows added %d", epoch,
                 counts.input_rows, counts.duplicates_removed + counts.clean_rows - added, counts.non_finite_removed, added)

    def _added(self, epoch: int, days: list[str]) -> int:
        paths = [os.path.join(self.rows, f"day={d}", f"epoch={epoch}") for d in days]
        paths = [p for p in paths if state_record.exists(self.spark, p)]
        return self.spark.read.schema(T.StructType(ROW_FIELDS)).parquet(*paths).count() if paths else 0


def start_ingestion_stream(spark: SparkSession, lines: DataFrame, work_dir: str, available_now: bool = True):
    """Start adding streamed capture lines to the flow table ``work_dir/flows``; returns the query."""
    table = FlowTable(spark, os.path.join(work_dir, "flows"))
    writer = (lines.writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
              .foreachBatch(lambda batch, epoch: table.add(batch, epoch)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ingest_captures_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the capture lines into a clean flow table until none are left, and return the table."""
    work = work_dir or run_folder(spark, "ingestion")
    start_ingestion_stream(spark, table_stream(spark, data_dir, "flow_csv", max_files_per_trigger), work).awaitTermination()
    return FlowTable(spark, os.path.join(work, "flows")).read()
