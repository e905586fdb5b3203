"""Feature drift between the training population and served traffic.

Each feature's reference deciles (approximate quantiles, a fixed-size
sketch per feature) cut both populations into ten bins; the population
stability index compares the bin shares:

    PSI = sum over bins of (current - reference) * ln(current / reference)

with empty bins given a tiny share.  Below 0.1 is usually read as stable,
0.1 to 0.25 as a moderate shift and above 0.25 as a major one.  Bin counts
are one grouped-free aggregation per population (ten conditional counts
per feature), so the data is scanned once per side and nothing is exploded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

DECILES = [i / 10 for i in range(1, 10)]
EMPTY_SHARE = 1e-6


def reference_edges(reference: DataFrame, features: list[str], rel_error: float = 1e-3) -> dict:
    """Decile edges per feature of the reference population (9 numbers each)."""
    cols = [f"`{f}`" for f in features]
    cast = reference.select(*[F.col(c).cast("double").alias(f) for c, f in zip(cols, features)])
    edges = cast.approxQuantile(features, DECILES, rel_error)
    return dict(zip(features, edges))


def bin_counts(df: DataFrame, edges: dict) -> dict:
    """``{feature: [count per bin]}``, bin k holding values above k edges."""
    aggs = []
    for f, cuts in edges.items():
        x = F.col(f"`{f}`").cast("double")
        b = sum((F.when(x > F.lit(float(c)), 1).otherwise(0) for c in cuts), F.lit(0))
        aggs += [F.count_if(b == F.lit(k)).alias(f"{f}#{k}") for k in range(len(cuts) + 1)]
    row = df.agg(*aggs).first().asDict()
    return {f: [row[f"{f}#{k}"] for k in range(len(cuts) + 1)] for f, cuts in edges.items()}


def psi(reference: list[int], current: list[int]) -> float:
    """Population stability index of two bin-count vectors."""
    rt, ct = sum(reference), sum(current)
    if rt == 0 or ct == 0:
        return float("nan")
    total = 0.0
    for r, c in zip(reference, current):
        rs, cs = max(r / rt, EMPTY_SHARE), max(c / ct, EMPTY_SHARE)
        total += (cs - rs) * math.log(cs / rs)
    return total


def feature_drift(reference: DataFrame, current: DataFrame, features: list[str]) -> list[tuple]:
    """``(feature, psi, reference_rows, current_rows, status)`` per feature."""
    edges = reference_edges(reference, features)
    ref, cur = bin_counts(reference, edges), bin_counts(current, edges)
    out = []
    for f in features:
        value = psi(ref[f], cur[f])
        status = ("unknown" if math.isnan(value) else "stable" if value < 0.1
                  else "moderate" if value < 0.25 else "major")
        out.append((f, value, int(sum(ref[f])), int(sum(cur[f])), status))
    return out
