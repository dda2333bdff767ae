"""Column expressions for sentiment labels, highlight colors and exact mean scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, rint, try_divide, when

LABELS = ("positive", "neutral", "negative")
LABEL_THRESHOLD = 0.05
UNITS_PER_POINT = 10_000


def nan_to_null(column: str = "sentiment_score") -> Column:
    """Replace NaN scores with null. Spark orders NaN above every number, so it must be removed before comparing."""
    return nanvl(col(column), lit(None).cast("double"))


def score_to_label(score: Column) -> Column:
    """Map a score to its sentiment label. The positive and negative thresholds are inclusive."""
    return (
        when(score >= LABEL_THRESHOLD, "positive")
        .when(score <= -LABEL_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )


def score_to_highlight(score: Column) -> Column:
    """Map a score to its report highlight color. Unlike labels, highlights use exclusive thresholds."""
    return when(score > LABEL_THRESHOLD, "green").when(score < -LABEL_THRESHOLD, "red")


def score_to_units(score: Column) -> Column:
    """Convert a score to fixed-point units of 0.0001 so that sums do not depend on row order."""
    return rint(score * UNITS_PER_POINT).try_cast("bigint")


def mean_score_from_units(total_units: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores that sum to ``total_units``, rounded half to even to three decimals.

    Dividing two integers in a single step keeps rounding ties exact. Adding zero normalizes ``-0.0``.
    """
    return rint(try_divide(total_units, count * 10)) / 1000 + 0.0


def mean_score(score: Column) -> Column:
    """Aggregate scores to their mean using :func:`mean_score_from_units`, returning null if there are none."""
    units = score_to_units(score)
    return mean_score_from_units(F.sum(units), F.count(units))
