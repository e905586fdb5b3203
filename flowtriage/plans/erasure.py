"""Erasing what is stored about one source address when its owner asks for it.

Requests hold the address in their bodies, the audit log holds its pseudonym.  Both tables are
written anew without those rows and then replace the old ones.  The record of an
erasure holds row counts only, neither the address nor its pseudonym, which can be traced back.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowtriage.functions.privacy import pseudonymize_ip
from flowtriage.plans.detection import max_audit_id
from flowtriage.session import run_folder
from flowtriage.sources.audit_store import AuditStore
from flowtriage.sources.tables import read_table, table_path


def names_address(text: Column, address: str) -> Column:
    """Whether ``text`` holds the address; one that goes on with further digits is another address."""
    return F.coalesce(text.rlike(rf"(?<![0-9]){re.escape(address)}(?![0-9])"), F.lit(False))


def erase_address(requests: DataFrame, audit_log: DataFrame, address: str, out_dir: str,
                  salt: str | None = None, last_id: int = 0) -> DataFrame:
    """Write both tables without the rows of ``address`` below ``out_dir`` and count them.

    Returns, and stores as ``erasures``, one row for each table: ``table_name``, ``rows_before``,
    ``rows_erased`` and ``rows_left``.  All other rows stay as they are, audit ids included.
    The folder ``audit`` notes the last id given before the erasure: detection that
    appends there (see ``AuditStore``) goes on after it, so no id of an erased record is given again.
    ``last_id`` is that note of an earlier erasure, whose last records the log no longer shows.
    Null bodies and pseudonyms belong to no address.
    """
    spark = requests.sparkSession
    of_address = {
        "detection_requests": (requests, names_address(F.col("body"), address)),
        "audit_log": (audit_log, F.coalesce(F.col("ip_hash") == pseudonymize_ip(F.lit(address), salt), F.lit(False))),
    }
    last = max(last_id, max_audit_id(audit_log))
    counts = None
    for name, (table, erased) in of_address.items():
        table.where(~erased).write.parquet(table_path(out_dir, name))
        row = table.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(erased).alias("rows_erased")).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_erased",
            (F.col("rows_before") - F.col("rows_erased")).alias("rows_left"))
        counts = row if counts is None else counts.union(row)
    AuditStore(spark, os.path.join(out_dir, "audit")).note("erasure", last, last)
    counts.write.parquet(os.path.join(out_dir, "erasures"))
    return spark.read.parquet(os.path.join(out_dir, "erasures"))


def erase_source_address(spark: SparkSession, data_dir: str, address: str = "192.168.7.23",
                         out_dir: str | None = None) -> DataFrame:
    """Erase one source address from the request feed and the audit log."""
    return erase_address(read_table(spark, data_dir, "detection_requests"), read_table(spark, data_dir, "audit_log"),
                         address, out_dir or run_folder(spark, "erasure"))


# The same counts in SQL (DuckDB dialect, whose patterns cannot look behind).
ERASE_SOURCE_ADDRESS_SQL = r"""
WITH marked AS (
  SELECT 'detection_requests' AS table_name,
         regexp_matches(body, '(^|[^0-9])192\.168\.7\.23([^0-9]|$)') AS erased FROM detection_requests
  UNION ALL
  SELECT 'audit_log', ip_hash = substr(sha256('192.168.7.23'), 1, 16) FROM audit_log)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased,
       count(*) FILTER (WHERE erased IS NOT TRUE) AS rows_left
FROM marked GROUP BY table_name
"""
