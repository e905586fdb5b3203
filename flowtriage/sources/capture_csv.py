"""Capture CSV files, given as a table of text lines.

Capture files differ in column order, in padding around header names and in
which columns they carry, and they repeat some headers.  A multi-file CSV
read binds columns by position, which would silently mix such files, so
every data line is bound to its own file's header by name:

* the header line of each file (``line_no`` 1) is split into cells, trimmed
  and turned into snake-case column names (a repeated name gets ``_1``);
* each file's header becomes one row holding, for every target column, the
  cell position it sits at (null when the file lacks it);
* data lines are joined to their file's row and each target column picks its
  cell by position (an array access), then parses it to the column type.

The header table has one row per file.  It is broadcast when a count shows
it is small; otherwise the join is a shuffle join, and adaptive execution
splits a file that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from flowtriage.functions.text import strip_unicode_space
from flowtriage.schema import FLOW_FIELDS

# Parsed capture rows: the flow columns plus the second 'Fwd Header Length'.
CAPTURE_FIELDS = FLOW_FIELDS + [("fwd_header_length_1", T.LongType())]

# Cells read as missing in every column.
MISSING_TOKENS = ["", "NA", "NaN"]
POS_INF_TOKENS = ["Infinity", "inf"]
NEG_INF_TOKENS = ["-Infinity", "-inf"]

BROADCAST_HEADER_LIMIT = 200_000

# Integer and decimal cell text, spaces allowed around the number.
INT_PATTERN = r"^ *[+-]?[0-9]+ *$"
FLOAT_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def column_name(header: Column) -> Column:
    """Snake-case name of a trimmed header: lower case, each run of other
    characters than a-z and 0-9 as one '_', no '_' at either end."""
    snake = F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_")
    return F.regexp_replace(snake, "^_+|_+$", "")


def header_cells(lines: DataFrame) -> DataFrame:
    """One row per header cell: file_name, position (1-based), header, column_name."""
    first = lines.where(F.col("line_no") == 1).select("file_name", "line")
    cells = first.select("file_name", F.posexplode(F.split(F.col("line"), ",", -1)).alias("p", "cell"))
    named = cells.select("file_name", (F.col("p") + 1).cast("int").alias("position"),
                         strip_unicode_space(F.col("cell")).alias("header"))
    named = named.withColumn("__base", column_name(F.col("header")))
    # Per file: a header line has a few dozen cells.
    nth = F.row_number().over(Window.partitionBy("file_name", "__base").orderBy("position")) - 1
    return named.select("file_name", "position", "header",
                        F.when(nth == 0, F.col("__base"))
                        .otherwise(F.concat(F.col("__base"), F.lit("_"), nth.cast("string")))
                        .alias("column_name"))


def header_positions(lines: DataFrame, fields=CAPTURE_FIELDS) -> DataFrame:
    """One row per file: ``__p_<column>`` = 1-based cell position of each
    target column in that file's header, null when absent."""
    cells = header_cells(lines)
    return cells.groupBy("file_name").agg(*[
        F.min(F.when(F.col("column_name") == F.lit(name), F.col("position"))).alias(f"__p_{name}")
        for name, _ in fields])


def _parse(cell: Column, dtype: T.DataType) -> Column:
    missing = cell.isNull() | cell.isin(MISSING_TOKENS)
    if isinstance(dtype, T.LongType):
        value = F.when(cell.rlike(INT_PATTERN), F.trim(cell).try_cast("long"))
    elif isinstance(dtype, T.DoubleType):
        value = (F.when(cell.isin(POS_INF_TOKENS), F.lit(float("inf")))
                 .when(cell.isin(NEG_INF_TOKENS), F.lit(float("-inf")))
                 .when(cell.rlike(FLOAT_PATTERN), F.trim(cell).try_cast("double")))
    else:
        value = cell
    return F.when(missing, F.lit(None).cast(dtype)).otherwise(value.cast(dtype))


def ensure_not_empty(lines: DataFrame) -> None:
    if not lines.limit(1).collect():
        raise ValueError("no capture file to read")


def read_flow_csv(lines: DataFrame, fields=CAPTURE_FIELDS, absent: str | None = None) -> DataFrame:
    """Typed flow rows from capture lines, bound by header name per file.

    Keeps ``file_name`` and ``line_no``; every data line that is not empty
    gives one row, repeats included.  Fails when there is no line at all.
    With ``absent`` a column of that name lists the columns that the row's file lacks.
    """
    positions = header_positions(lines, fields)
    n_files = positions.count()
    if n_files == 0:
        ensure_not_empty(lines)
    if n_files <= BROADCAST_HEADER_LIMIT:
        positions = F.broadcast(positions)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", F.split(F.col("line"), ",", -1).alias("__cells"))
    bound = data.join(positions, "file_name", "left")
    cols = []
    for name, dtype in fields:
        pos = F.col(f"__p_{name}")
        cell = F.when(pos.isNotNull(), F.try_element_at(F.col("__cells"), pos))
        cols.append(_parse(cell, dtype).alias(name))
    if absent:
        lacking = F.array(*[F.when(F.col(f"__p_{name}").isNull(), name) for name, _ in fields])
        cols.append(F.array_compact(lacking).alias(absent))
    return bound.select("file_name", F.col("line_no").cast("long").alias("line_no"), *cols)


BROADCAST_BLOCK_LIMIT = 200_000


def read_capture_lines(spark, path: str, file_glob: str = "*.csv", encoding: str = "ISO-8859-1",
                       recursive: bool = True) -> DataFrame:
    """Capture files below ``path`` as ``file_name, line_no, line`` rows.

    Files are decoded as latin-1 by default.  Each line is read whole (no
    separator or quote character applies), blank lines are skipped and not
    counted.  ``file_name`` is the file's full path, so equal names in
    different folders stay apart.

    Line numbers come from the reading order inside each file split: rows
    are tagged with ``monotonically_increasing_id`` and the split's start
    offset, the tagged rows are checkpointed (so the tags never change),
    and a small per-split table of row counts gives each split's first
    line number.  No file is ever read by a single task as a whole.
    """
    from flowtriage.session import checkpoint_root
    checkpoint_root(spark)
    raw = (spark.read.schema("line string")
           .option("sep", "\u0001").option("quote", "\u0000").option("header", "false")
           .option("encoding", encoding).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("pathGlobFilter", file_glob).option("recursiveFileLookup", str(recursive).lower())
           .csv(path))
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
        F.coalesce(F.col("line"), F.lit("")).alias("line")).checkpoint(eager=True)
    blocks = tagged.groupBy("file_name", "__block").agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy("file_name").orderBy("__block")
                                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("file_name", "__block", "__first",
                            F.coalesce(earlier, F.lit(0)).alias("__before"))
    if offsets.count() <= BROADCAST_BLOCK_LIMIT:
        offsets = F.broadcast(offsets)
    numbered = tagged.join(offsets, ["file_name", "__block"])
    line_no = F.col("__before") + (F.col("__mid") - F.col("__first")) + F.lit(1)
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "line")


def read_capture_files(spark, path: str, file_glob: str = "*.csv",
                       encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed flow rows from every capture file below ``path``, bound to each
    file's own header by name.  Fails when there is no file."""
    return read_flow_csv(read_capture_lines(spark, path, file_glob, encoding))


def capture_file_summary(lines: DataFrame, fields=CAPTURE_FIELDS) -> DataFrame:
    """Quality of each capture file: data lines, header cells, expected
    columns the header lacks, and parsed rows holding a missing or
    non-finite value (the rows cleaning will drop)."""
    from flowtriage.operators.cleaning import finite_row
    names = [n for n, _ in fields]
    headers = header_cells(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("header_cells"),
        F.collect_set("column_name").alias("__cols"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(n) for n in names]), F.col("__cols")))
    parsed = read_flow_csv(lines, fields)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~finite_row(parsed, names)).alias("incomplete_rows"))
    return (headers.join(per_file, "file_name", "full")
            .select("file_name", F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("header_cells", F.lit(0)).alias("header_cells"),
                    missing.alias("missing_columns"),
                    F.coalesce("incomplete_rows", F.lit(0)).alias("incomplete_rows")))
