"""Sentiment labels from compound scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compound-score thresholds: at least POSITIVE_AT is Positive, at most
# NEGATIVE_AT is Negative, anything between is Neutral.
POSITIVE_AT = "0.05"
NEGATIVE_AT = "-0.05"
LABELS = ("Positive", "Neutral", "Negative")


def sentiment_label(score: Column) -> Column:
    """Positive / Neutral / Negative; NULL for an unscored row."""
    pos = F.lit(POSITIVE_AT).cast("decimal(6,4)")
    neg = F.lit(NEGATIVE_AT).cast("decimal(6,4)")
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= pos, "Positive")
            .when(score <= neg, "Negative")
            .otherwise("Neutral"))
