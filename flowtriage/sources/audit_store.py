"""The append-only audit table.

Records lie in ``records/date=<UTC day>/batch=<id>`` folders.  A batch looks up earlier
records on the days of its own records only, so its cost does not grow with the
history.  A retried batch replaces its own folders and nothing else.  A small record
beside them holds the last id given, so that numbering goes on without reading any records.

Records carry the key of what was scored (a request id, or a capture file and line), which
makes repeats detectable; neither raw addresses nor narratives are stored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowtriage.sources import state_record

AUDIT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip_hash", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("technique_id", T.StringType()),
    T.StructField("tactic", T.StringType()),
    T.StructField("top_features", T.StringType()),
    T.StructField("model_version", T.StringType()),
]
AUDIT_COLUMNS = [f.name for f in AUDIT_FIELDS]
REQUEST_KEY = (T.StructField("request_id", T.LongType()),)


def audit_day(instant: Column) -> Column:
    """The UTC day of an instant as text, whatever the session time zone; ``none`` for null."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
    return F.coalesce(day.cast("string"), F.lit("none"))


class AuditStore:
    """Audit records below ``path``; the folder is created on first append."""

    def __init__(self, spark: SparkSession, path: str, key: tuple[T.StructField, ...] = REQUEST_KEY):
        self.spark = spark
        self.records = os.path.join(path, "records")
        self.state = os.path.join(path, "last.json")
        self.fields = [*AUDIT_FIELDS, *key]

    def read(self, days: list[str] | None = None, exclude_batch: str | None = None) -> DataFrame:
        """Records (with ``date`` and ``batch``) of all days, or of ``days``, optionally without one batch."""
        schema = T.StructType([*self.fields, T.StructField("date", T.StringType()), T.StructField("batch", T.StringType())])
        paths = [self.records] if days is None else [os.path.join(self.records, f"date={d}") for d in days]
        paths = [p for p in paths if state_record.exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.records).parquet(*paths)
        return found if exclude_batch is None else found.where(F.col("batch") != F.lit(exclude_batch))

    def batch(self, batch: str, days: list[str] | None = None) -> DataFrame:
        return self.read(days).where(F.col("batch") == F.lit(batch))

    def append(self, records: DataFrame, batch: str) -> None:
        """Write one batch of records; writing the same batch again replaces it."""
        (records.select(*[F.col(f.name).cast(f.dataType) for f in self.fields])
         .withColumns({"date": audit_day(F.col("timestamp")), "batch": F.lit(batch)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch")
         .parquet(self.records))

    def last_id(self, batch: str) -> int | None:
        """The last id given before ``batch``, or None when no batch was noted yet."""
        record = state_record.read_record(self.spark, self.state)
        if record is None:
            return None
        return record["before"] if record["batch"] == batch else record["last"]

    def note(self, batch: str, before: int, last: int) -> None:
        """Remember that ``batch`` was given the ids behind ``before``, up to ``last``."""
        state_record.write_record(self.spark, self.state, {"batch": batch, "before": before, "last": last})
