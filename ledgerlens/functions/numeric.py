"""Money and ratio helpers.

Money is added and multiplied as DECIMAL(18,2) and rounded half up; ratios
are doubles, and every division goes through ``try_divide`` so that a zero
denominator yields null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY


def money(col: Column | str) -> Column:
    """Cast to DECIMAL(18,2)."""
    return _col(col).cast(MONEY)


def round_money(col: Column | str) -> Column:
    """Round half up to cents and cast to DECIMAL(18,2)."""
    return F.round(_col(col), 2).cast(MONEY)


def round_double(col: Column | str, places: int) -> Column:
    """Round half up to ``places`` and return a double."""
    return F.round(_col(col), places).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def decimal_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Decimal division keeping 14 decimals, null on a zero denominator (for rounding half up).

    Operands are cast to DECIMAL(24,4) (20 integer digits).  With wider
    operands Spark would cut the quotient to 6 decimals, and rounding that
    again to cents can round twice (0.1149998 → 0.115000 → 0.12).
    """
    return F.try_divide(_col(numerator).cast("decimal(24,4)"), _col(denominator).cast("decimal(24,4)"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
