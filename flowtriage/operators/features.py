"""Feature engineering: identifier removal and the three ratio features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.schema import IDENTIFIER_COLUMNS, LABEL

# Added to every denominator so empty flows and zero durations do not fail
# (ANSI mode raises on division by zero, even for doubles).
EPSILON = 1e-9


def drop_identifiers(df: DataFrame, identifiers: list[str] | None = None) -> DataFrame:
    """Drop whichever identifier columns are present; the rest keep their order."""
    present = [c for c in (identifiers or IDENTIFIER_COLUMNS) if c in df.columns]
    return df.drop(*present)


def share(part: Column, other: Column) -> Column:
    """``part / (part + other + 1e-9)`` as a double."""
    return part.cast("double") / (part.cast("double") + other.cast("double") + F.lit(EPSILON))


def fwd_bwd_ratio(df: DataFrame) -> Column:
    """Forward share of packets (named a ratio, but it is a share in [0, 1))."""
    return share(F.col("total_fwd_packets"), F.col("total_backward_packets"))


def fwd_bytes_ratio(df: DataFrame) -> Column:
    """Forward share of bytes."""
    return share(F.col("total_length_of_fwd_packets"), F.col("total_length_of_bwd_packets"))


def pkt_rate(df: DataFrame) -> Column:
    """Packets per microsecond of duration, without unit change or clipping."""
    packets = F.col("total_fwd_packets").cast("double") + F.col("total_backward_packets").cast("double")
    return packets / (F.col("flow_duration").cast("double") + F.lit(EPSILON))


# Each derived feature with the input columns it needs.
DERIVED = [
    ("fwd_bwd_ratio", fwd_bwd_ratio, ["total_fwd_packets", "total_backward_packets"]),
    ("fwd_bytes_ratio", fwd_bytes_ratio, ["total_length_of_fwd_packets", "total_length_of_bwd_packets"]),
    ("pkt_rate", pkt_rate, ["total_fwd_packets", "total_backward_packets", "flow_duration"]),
]


def add_derived_features(df: DataFrame, only_absent: bool = False) -> DataFrame:
    """Add the ratio features whose inputs are all present.

    With ``only_absent`` a feature already in the frame is left as it is.
    """
    new = {}
    for name, fn, inputs in DERIVED:
        if only_absent and name in df.columns:
            continue
        if all(c in df.columns for c in inputs):
            new[name] = fn(df)
    return df.withColumns(new) if new else df


def feature_columns(df: DataFrame, label_col: str = LABEL,
                    exclude: tuple[str, ...] = ("split",)) -> list[str]:
    """Every column that is not the label or bookkeeping is a model feature."""
    return [c for c in df.columns if c != label_col and c not in exclude]


def engineer_features(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Identifiers out, ratio features in; measures first, then the new three,
    then label (and split, when present)."""
    base = drop_identifiers(df).transform(add_derived_features)
    tail = [c for c in (label_col, "split") if c in base.columns]
    head = [c for c in base.columns if c not in tail]
    return base.select(*head, *tail)
