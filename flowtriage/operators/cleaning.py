"""Cleaning the flow table: repeats, non-finite values and class labels.

The order matters and follows the capture tooling: repeated rows are removed
first (over every column, labels still padded), then rows holding a missing
or non-finite value, and only then are labels trimmed and consolidated.  Two
rows that become equal in the last step therefore both survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, Window

from flowtriage.functions.text import strip_unicode_space
from flowtriage.schema import LABEL, double_columns

# Raw labels folded into one consolidated class each.  The web-attack names
# carry the mis-decoded dash (U+00EF U+00BF U+00BD) found in the captures.
DOS_LABELS = ["DoS Hulk", "DoS GoldenEye", "DoS slowloris", "DoS Slowhttptest", "DDoS"]
WEB_ATTACK_LABELS = [
    "Web Attack ï¿½ Brute Force",
    "Web Attack ï¿½ XSS",
    "Web Attack ï¿½ Sql Injection",
]
DEFAULT_LABEL_MAP = {**{v: "DDoS" for v in DOS_LABELS},
                     **{v: "Web Attack" for v in WEB_ATTACK_LABELS}}


def dedup_flows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct row (null equals null, NaN equals NaN).

    Spark normalises NaN and -0.0 in grouping keys, and the aggregation is
    combined map-side, so heavily repeated rows collapse before the shuffle.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def finite_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when no column is null and no double column is NaN or infinite."""
    cols = columns or df.columns
    doubles = set(double_columns(df.schema))
    conds = []
    for c in cols:
        col = F.col(f"`{c}`")
        conds.append(col.isNotNull())
        if c in doubles:
            conds.append(~F.isnan(col))
            conds.append(F.abs(col) != F.lit(float("inf")))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_non_finite(df: DataFrame) -> DataFrame:
    """Drop rows with a null anywhere (label included) or NaN/±Inf in a double column.

    ``na.drop()`` would keep infinities, so they are tested explicitly.
    """
    return df.where(finite_row(df))


def consolidate_label(label: Column, label_map: dict[str, str] | None = None) -> Column:
    """Trim Unicode white space, then replace whole values by the class map.

    The map is a literal map: one lookup per row instead of a chain of
    comparisons, and the trimmed text is computed once.
    """
    mapping = DEFAULT_LABEL_MAP if label_map is None else label_map
    trimmed = strip_unicode_space(label)
    if not mapping:
        return trimmed
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[trimmed], trimmed)


def normalize_labels(df: DataFrame, label_col: str = LABEL,
                     label_map: dict[str, str] | None = None) -> DataFrame:
    """Trim and consolidate the label column in place; other columns pass through."""
    return df.withColumn(label_col, consolidate_label(F.col(label_col), label_map))


def clean_flows(df: DataFrame, label_col: str = LABEL,
                label_map: dict[str, str] | None = None,
                subset: list[str] | None = None) -> DataFrame:
    """Repeats out, then non-finite rows out, then labels normalised."""
    return (df.transform(lambda d: dedup_flows(d, subset))
              .transform(drop_non_finite)
              .transform(lambda d: normalize_labels(d, label_col, label_map)))


def cleaning_report(df: DataFrame) -> DataFrame:
    """One row: input rows, repeats removed, non-finite rows removed, rows kept.

    A single grouped pass: rows are grouped by every column (combined
    map-side), and the group sizes and flags are summed.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    groups = groups.withColumn("__bad", ~finite_row(groups, df.columns))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("input_rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.count_if(F.col("__bad")).alias("non_finite_removed"),
    ).select(
        "input_rows",
        (F.col("input_rows") - F.col("__distinct")).alias("duplicates_removed"),
        "non_finite_removed",
        (F.col("__distinct") - F.col("non_finite_removed")).alias("clean_rows"),
    )


def label_distribution(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows per class, most frequent first, with a gap-free rank (ties by label).

    The window runs over the grouped result, one row per class, so its single
    partition holds only as many rows as there are classes.
    """
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("flows"))
    order = Window.orderBy(F.col("flows").desc(), F.col("label").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def distinct_finite_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows without missing or non-finite values, and the cleaning report, from a single shuffle.

    Rows are grouped by every column once (with their copy counts) and the
    grouped table is checkpointed; both results read it.
    """
    from flowtriage.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    cols = [F.col(f"`{c}`") for c in df.columns]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).checkpoint(eager=True)
    finite = finite_row(grouped, df.columns)
    report = grouped.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("input_rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.count_if(~finite).alias("non_finite_removed"),
    ).select(
        "input_rows",
        (F.col("input_rows") - F.col("__distinct")).alias("duplicates_removed"),
        "non_finite_removed",
        (F.col("__distinct") - F.col("non_finite_removed")).alias("clean_rows"),
    )
    return grouped.where(finite).select(*cols), report


def clean_with_report(df: DataFrame, label_col: str = LABEL,
                      label_map: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean rows, exactly as ``clean_flows`` gives them, and the cleaning report."""
    rows, report = distinct_finite_rows(df)
    return normalize_labels(rows, label_col, label_map), report
