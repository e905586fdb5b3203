"""Threat flags and severity tiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from flowtriage.schema import BENIGN

# Confidence strictly above this is graded 'high'.
HIGH_CONFIDENCE = 0.9


def is_threat(prediction: Column) -> Column:
    """A detection is a threat when its class is not BENIGN (case-sensitive)."""
    return prediction != F.lit(BENIGN)


def severity(prediction: Column, confidence: Column) -> Column:
    """None for benign, 'high' above 0.9 confidence, else 'medium'."""
    return (F.when(prediction == F.lit(BENIGN), F.lit(None).cast("string"))
            .when(confidence > F.lit(HIGH_CONFIDENCE), F.lit("high"))
            .otherwise(F.lit("medium")))
