"""Lenient parsing of an uploaded sales ledger whose fields are all text.

Uploaded files are typed by hand: dates come in several layouts, numbers carry
blanks, currency signs or junk, and names carry tabs.  These helpers turn such
text into typed values with the repair rules of the import, entirely as
built-in column expressions so that they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY

# Date layouts accepted for an order date, tried in this order.
LEDGER_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "d MMM yyyy")

# Replacement values for missing text fields of a ledger row.
DEFAULT_PRODUCT = "General Product"
DEFAULT_CATEGORY = "General"
DEFAULT_CUSTOMER = "Guest Buyer"
DEFAULT_REGION = "Global"
DEFAULT_SEGMENT = "SMB"

# Amount used when the revenue text cannot be read as a number.
FALLBACK_AMOUNT = "100.00"

# Decimals that a number keeps until it is rounded or truncated.
KEPT_DECIMALS = 10
# Sign, digits before and after the point, exponent.
_NUMBER = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def text_or_default(col: Column | str, default: str) -> Column:
    """Stripped text, or ``default`` when it is null or empty after stripping."""
    stripped = strip_text(col)
    return F.when(stripped.isNull() | (stripped == ""), F.lit(default)).otherwise(stripped)


def is_blank(col: Column | str) -> Column:
    stripped = strip_text(col)
    return stripped.isNull() | (stripped == "")


def parse_ledger_date(col: Column | str, formats=LEDGER_DATE_FORMATS) -> Column:
    """The first layout that reads the stripped text, as a date; null if none does."""
    stripped = strip_text(col)
    attempts = [F.try_to_timestamp(stripped, F.lit(fmt)) for fmt in formats]
    return F.to_date(F.coalesce(*attempts))


def _cut(text: Column) -> Column:
    """Number text without exponent and without the digits past the tenth decimal, which a cast would round."""
    def part(k: int) -> Column:
        return F.regexp_extract(text, _NUMBER, k)

    limit = 100_000  # an exponent past it makes the number 0 or too large anyway
    exponent = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.coalesce(part(4).try_cast("double"), F.lit(0)))).cast("int")
    # Where the decimal point belongs among the digits, which get zeros on either side to reach it.
    point = F.greatest(F.length(part(2)) + exponent, F.lit(-KEPT_DECIMALS))
    whole = F.greatest(point, F.lit(0))
    digits = F.concat(F.repeat(F.lit("0"), whole - point), part(2), part(3))
    digits = F.rpad(digits, F.greatest(F.length(digits), whole), "0")
    return F.concat(part(1), F.lit("0"), F.substr(digits, F.lit(1), whole), F.lit("."),
                    F.substr(digits, whole + 1, F.lit(KEPT_DECIMALS)))


def _exact(col: Column | str) -> Column:
    """The text as a number (exponent allowed), cut after ten decimals; null if unreadable."""
    text = strip_text(col)
    plain = (F.length(text) <= KEPT_DECIMALS) & ~text.rlike("[eE]")
    return F.when(plain | ~text.rlike(_NUMBER), text).otherwise(_cut(text)).try_cast("decimal(38,10)")


def parse_quantity(col: Column | str) -> Column:
    """Quantity text read as a number and truncated toward zero; 1 when bad or not positive."""
    whole = _exact(col).try_cast("int")
    return F.when(whole.isNull() | (whole <= 0), F.lit(1)).otherwise(whole)


def quantity_is_defaulted(col: Column | str) -> Column:
    whole = _exact(col).try_cast("int")
    return whole.isNull() | (whole <= 0)


def read_amount(col: Column | str) -> Column:
    """Amount text read as a decimal (exponent allowed), rounded half up to cents; null if unreadable."""
    return F.round(_exact(col), 2).try_cast(MONEY)


def amount_is_negative(col: Column | str) -> Column:
    """Whether the amount is readable and below 0, before any rounding."""
    return F.coalesce(read_amount(col).isNotNull() & strip_text(col).rlike(r"^-[0-9.]*[1-9]"), F.lit(False))


def parse_amount(col: Column | str) -> Column:
    """Readable amounts keep their cents; unreadable ones become 100.00, negative ones 0."""
    amount = read_amount(col)
    return (F.when(amount.isNull(), F.lit(FALLBACK_AMOUNT).cast(MONEY))
            .when(amount < 0, F.lit(0).cast(MONEY))
            .otherwise(amount))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
