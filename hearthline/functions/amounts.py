"""Parse integer amounts from free-text prices, charges and lease lengths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AMOUNT = 1_000_000_000

_AMOUNT_PATTERN = r"(?i)\d++(?:,\d++)*+(?:\.\d++)?+(?:[km](?![a-z]))?"
# Beyond twelve decimal places, only the next digit and the first digit that differs from it can break a rounding tie.
_EXCESS_DECIMALS_OR_UNIT_PATTERN = r"(\.\d{12})(\d)\2*+(\d?)\d*+|[kKmM]"


def _parse_amount(text: Column, multiplier: Column) -> Column:
    """Parse the first number, scale it by any k or m suffix and by ``multiplier``, and round half up to an integer."""
    amount = F.replace(F.regexp_extract(text, _AMOUNT_PATTERN, 0), F.lit(","))
    unit = F.right(amount, F.lit(1))
    factor = (
        F.when(unit.isin("k", "K"), 1_000)
        .when(unit.isin("m", "M"), 1_000_000)
        .otherwise(1)
        * multiplier
    )
    number = F.regexp_replace(
        amount, _EXCESS_DECIMALS_OR_UNIT_PATTERN, "$1$2$3"
    ).try_cast("decimal(24,14)")
    # Fast path: most amounts are plain digits and need no decimal arithmetic.
    rounded = F.when(
        amount.rlike(r"\A\d{1,10}\z"), amount.cast("bigint") * multiplier
    ).when(amount != "", F.round(number * factor.cast("decimal(8,0)")).cast("bigint"))
    return F.when(rounded <= MAX_AMOUNT, rounded)


def price_gbp(price: Column) -> Column:
    """Parse the asking price in pounds, or a range's lower bound. Null for 'POA', zero or over ``MAX_AMOUNT``."""
    return F.nullif(_parse_amount(price, F.lit(1)), F.lit(0))


def yearly_gbp(charge: Column) -> Column:
    """Convert a monthly, quarterly or yearly charge to pounds per year."""
    return _parse_amount(
        charge,
        F.when(charge.rlike("(?i)month|pcm"), 12)
        .when(charge.rlike("(?i)quarter"), 4)
        .otherwise(1),
    )


def lease_years(remaining: Column) -> Column:
    return _parse_amount(remaining, F.lit(1)).cast("int")
