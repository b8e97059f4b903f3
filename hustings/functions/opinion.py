"""Predicates and labels derived from a post's ``polarity`` and ``subjectivity`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The two opinion labels shown on the dashboard.
APPROVES = "post approves of candidate"
DISAPPROVES = "post disapproves of candidate"
# The three classes in the hand-labelled dataset.
POSITIVE, NEGATIVE, NEUTRAL = LABELS = ("Positive", "Negative", "Neutral")

SUBJECTIVITY_CUTOFF = 0.5


def is_opinion(cutoff: float = SUBJECTIVITY_CUTOFF) -> Column:
    """Match posts with nonzero polarity and subjectivity below ``cutoff``, excluding nulls."""
    return (col("polarity") != 0) & (col("subjectivity") < cutoff)


def is_approving() -> Column:
    return col("polarity") > 0


def opinion_label() -> Column:
    """Label an opinion as approving or disapproving."""
    return when(is_approving(), APPROVES).otherwise(DISAPPROVES)


def polarity_label() -> Column:
    """Map the sign of the polarity to a sentiment class."""
    return (
        when(is_approving(), POSITIVE)
        .when(col("polarity") < 0, NEGATIVE)
        .otherwise(NEUTRAL)
    )
