"""Small records of a job's progress, replaced as a whole.

A record is a JSON object in a file of its own.  A new one is written beside it
and renamed over it, so a reader, or a job that starts again after a crash, finds the old
or the new record and never a part of one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, files = _file_system(spark, path)
    return files.exists(target)


def read_record(spark: SparkSession, path: str) -> dict | None:
    """The record at ``path``, or None before the first one."""
    target, files = _file_system(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Put ``record`` in place of the one at ``path``."""
    target, files = _file_system(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    fresh = hadoop.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    stream = files.create(fresh, True)
    stream.write(json.dumps(record).encode())
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    qualified = files.makeQualified(target)
    hadoop.FileContext.getFileContext(qualified.toUri(), spark._jsc.hadoopConfiguration()).rename(
        files.makeQualified(fresh), qualified, options)
