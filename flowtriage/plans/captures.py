"""Jobs over the raw capture files (the ``flow_csv`` lines table)."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from flowtriage.functions.text import UNICODE_SPACE_CLASS as _WS
from flowtriage.operators import cleaning, sampling
from flowtriage.session import checkpoint_root, run_folder
from flowtriage.sources import capture_csv, splits as split_store
from flowtriage.sources.tables import read_table

log = logging.getLogger("flowtriage")


def capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_csv")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header cell of every capture file with its column name."""
    return capture_csv.header_cells(capture_lines(spark, data_dir))


def read_flow_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow rows parsed from the capture lines."""
    return capture_csv.read_flow_csv(capture_lines(spark, data_dir))


def read_capture_files(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Typed flow rows parsed from the capture CSV files in a folder."""
    return capture_csv.read_capture_files(spark, capture_dir)


def capture_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: lines, header cells, absent columns and incomplete rows."""
    return capture_csv.capture_file_summary(capture_lines(spark, data_dir))


def union_flows(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append parsed capture rows to the flow table, matching columns by name.

    Each run writes its parsed rows to a ``batch=<id>`` folder of its own below
    ``table_dir``, so earlier rows are never rewritten.  The result is the
    existing flow table and the rows of this run, aligned by name.
    """
    existing = read_table(spark, data_dir, "flow_records")
    parsed = read_flow_csv(spark, data_dir).drop("file_name", "line_no")
    target = os.path.join(table_dir or run_folder(spark, "flow_table"), f"batch={uuid.uuid4().hex}")
    parsed.write.parquet(target)
    appended = spark.read.parquet(target)
    return existing.unionByName(appended, allowMissingColumns=True)


def prepare_flow_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Parse every capture line, clean, split 80/20 by class and write both splits."""
    parsed = capture_csv.read_flow_csv(capture_lines(spark, data_dir))
    return split_captures(parsed, out_dir, test_share, seed)


def preprocess_capture_folder(spark: SparkSession, capture_dir: str, out_dir: str | None = None,
                              test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The same job from a folder of capture CSV files; other files are ignored."""
    return split_captures(read_capture_files(spark, capture_dir), out_dir, test_share, seed)


def split_captures(parsed: DataFrame, out_dir: str | None = None, test_share: float = 0.2,
                   seed: int = 42) -> DataFrame:
    """Clean parsed captures, split them by class and write both splits.

    Logs the cleaning counts and the class distribution.  The split table
    replaces earlier output; the result is read back from it.  A class with
    a single row follows the quota rule instead of failing the job.
    """
    spark = parsed.sparkSession
    # Parsed once and checkpointed: the report, the class counts and the
    # split all read it instead of parsing every line again.
    checkpoint_root(spark)
    parsed = parsed.drop("file_name", "line_no").checkpoint(eager=True)
    clean, report_df = cleaning.clean_with_report(parsed)
    report = report_df.first()
    log.info("rows in %d, duplicates removed %d, non-finite rows removed %d, clean rows %d",
             report.input_rows, report.duplicates_removed, report.non_finite_removed, report.clean_rows)
    for r in cleaning.label_distribution(clean).orderBy("rank").collect():
        log.info("class %s: %d flows", r.label, r.flows)
    target = out_dir or run_folder(spark, "prepared_splits")
    # Raw captures can carry a rare label spelling seen once; it is kept and
    # split by the quota rule rather than failing the whole job.
    split_store.write_splits(sampling.stratified_split(clean, test_share, seed,
                                                       single_row_classes="keep"), target)
    return split_store.read_splits(spark, target).select(*parsed.columns, "split")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).


_TRIMMED = f"regexp_replace(cell, '^{_WS}+|{_WS}+$', '', 'g')"

NORMALIZE_HEADERS_SQL = f"""
WITH cells AS (
  SELECT file_name, generate_subscripts(string_split(line, ','), 1) AS position,
         unnest(string_split(line, ',')) AS cell
  FROM flow_csv WHERE line_no = 1),
named AS (
  SELECT file_name, CAST(position AS INTEGER) AS position, {_TRIMMED} AS header,
         regexp_replace(regexp_replace(lower({_TRIMMED}), '[^a-z0-9]+', '_', 'g'),
                        '^_+|_+$', '', 'g') AS base
  FROM cells)
SELECT file_name, position, header,
       CASE WHEN rn = 0 THEN base ELSE base || '_' || CAST(rn AS VARCHAR) END AS column_name
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, base ORDER BY position) - 1 AS rn
      FROM named) x
"""


def _cell_sql(name: str, dtype) -> str:
    cell = f"d.cells[p.{name}]"
    missing = f"{cell} IS NULL OR {cell} IN ('', 'NA', 'NaN')"
    if dtype.typeName() == "long":
        value = (f"CASE WHEN regexp_matches({cell}, '{capture_csv.INT_PATTERN}') "
                 f"THEN TRY_CAST(trim({cell}) AS BIGINT) END")
    elif dtype.typeName() == "double":
        value = (f"CASE WHEN {cell} IN ('Infinity', 'inf') THEN 'inf'::DOUBLE "
                 f"WHEN {cell} IN ('-Infinity', '-inf') THEN '-inf'::DOUBLE "
                 f"WHEN regexp_matches({cell}, '{capture_csv.FLOAT_PATTERN}') "
                 f"THEN TRY_CAST(trim({cell}) AS DOUBLE) END")
    else:
        value = cell
    return f"CASE WHEN {missing} THEN NULL ELSE {value} END AS {name}"


_POSITIONS = ", ".join(
    f"max(position) FILTER (WHERE column_name = '{n}') AS {n}" for n, _ in capture_csv.CAPTURE_FIELDS)

READ_FLOW_CSV_SQL = f"""
WITH h AS ({NORMALIZE_HEADERS_SQL}),
p AS (SELECT file_name, {_POSITIONS} FROM h GROUP BY file_name),
d AS (SELECT file_name, line_no, string_split(line, ',') AS cells
      FROM flow_csv WHERE line_no > 1 AND line <> '')
SELECT d.file_name, d.line_no, {", ".join(_cell_sql(n, t) for n, t in capture_csv.CAPTURE_FIELDS)}
FROM d LEFT JOIN p ON p.file_name = d.file_name
"""

UNION_FLOWS_SQL = f"""
SELECT *, CAST(NULL AS BIGINT) AS fwd_header_length_1 FROM flow_records
UNION ALL
SELECT {", ".join(n for n, _ in capture_csv.CAPTURE_FIELDS)} FROM ({READ_FLOW_CSV_SQL}) r
"""

_ALL_NAMES = [n for n, _ in capture_csv.CAPTURE_FIELDS]
_DOUBLE_NAMES = [n for n, t in capture_csv.CAPTURE_FIELDS if t.typeName() == "double"]
_COMPLETE = " AND ".join([f"{n} IS NOT NULL" for n in _ALL_NAMES]
                         + [f"isfinite({n})" for n in _DOUBLE_NAMES])
_EXPECTED = "[" + ", ".join(f"'{n}'" for n in _ALL_NAMES) + "]"

CAPTURE_FILE_SUMMARY_SQL = f"""
WITH h AS (SELECT file_name, count(*) AS header_cells, list(column_name) AS cols
           FROM ({NORMALIZE_HEADERS_SQL}) x GROUP BY file_name),
r AS (SELECT file_name, count(*) AS data_lines,
             count(*) FILTER (WHERE NOT coalesce({_COMPLETE}, false)) AS incomplete_rows
      FROM ({READ_FLOW_CSV_SQL}) y GROUP BY file_name)
SELECT coalesce(h.file_name, r.file_name) AS file_name, coalesce(r.data_lines, 0) AS data_lines,
       coalesce(h.header_cells, 0) AS header_cells,
       list_sort(list_filter({_EXPECTED}, lambda n: NOT list_contains(h.cols, n))) AS missing_columns,
       coalesce(r.incomplete_rows, 0) AS incomplete_rows
FROM h FULL JOIN r ON h.file_name = r.file_name
"""
