"""Exact integer arithmetic for published metrics.

A sum of doubles depends on task completion order, so a share on a rounding boundary would be
nondeterministic. Polarity has four decimal places, so it is scaled by 10,000 and summed as integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, rint, try_divide

from hustings.functions.columns import ColumnOrName, as_column

POLARITY_SCALE = 10_000


def to_polarity_units(polarity: ColumnOrName = "polarity") -> Column:
    """Convert polarity to a fixed-point integer in ten-thousandths."""
    return rint(as_column(polarity) * POLARITY_SCALE).cast("long")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide two integers, rounding half away from zero. Return null on division by zero."""
    return F.round(_decimal_ratio(numerator, denominator), decimals).cast("double")


def rounded_ratio_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Like :func:`rounded_ratio`, but with half-even (banker's) rounding."""
    return bround(_decimal_ratio(numerator, denominator), decimals).cast("double")


def rounded_share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total``, rounded to three decimal places for the dashboard."""
    return rounded_ratio(part, total, 3)


def rounded_weight(weighted_units: ColumnOrName) -> Column:
    """Unscale vote-weighted polarity units and round to two decimal places for the dashboard."""
    return rounded_ratio(weighted_units, lit(POLARITY_SCALE), 2)


def _decimal_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide to 19 decimal places, enough to distinguish exact rounding ties from near ties."""
    decimal_type = "decimal(19,0)"
    return try_divide(
        as_column(numerator).cast(decimal_type),
        as_column(denominator).cast(decimal_type),
    )
