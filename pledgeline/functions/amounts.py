"""Parse manually entered pledge amounts into cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column


def parse_cents(text: ColumnOrName) -> Column:
    """Parse an amount into cents as a 32-bit integer. Blank gives 0; invalid text gives null.

    Separators are stripped rather than interpreted, so ``7,50`` is 750 and ``7,5`` is 75.
    """
    digits = F.trim(F.replace(F.replace(column(text), F.lit(",")), F.lit(".")))
    return F.when(digits == "", 0).when(
        digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("int")
    )


def is_invalid_amount(text: ColumnOrName) -> Column:
    """Return whether the text is non-null but cannot be parsed as an amount."""
    return column(text).isNotNull() & parse_cents(text).isNull()


def parse_effective_amount(
    override: ColumnOrName, original: ColumnOrName, strict: bool = False
) -> Column:
    """Parse the override amount if it is non-null, otherwise the original pledge.

    An invalid override does not fall back to the original, which the donor has withdrawn. It
    returns null, or fails the job if ``strict`` is set.
    """
    text = F.coalesce(column(override), column(original))
    if not strict:
        return parse_cents(text)
    parse_error = F.raise_error(F.concat(F.lit("Unreadable amount: "), text))
    return F.when(is_invalid_amount(text), parse_error).otherwise(parse_cents(text))
