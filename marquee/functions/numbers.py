"""Numeric parsers for scraped text. All return null on invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DURATION_PATTERN = r"\A(?:([0-9]{1,5}) min|([0-9]{1,5})h ([0-9]{1,5})m)\z"


def extract_first_digits(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a string: ``(II) (2001)`` yields ``2001``."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def extract_count_digits(text: Column) -> Column:
    """Strip commas from a count such as ``1,234``, returning null unless only digits remain."""
    digits = F.replace(text, F.lit(","))
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits)


def parse_first_integer(text: Column) -> Column:
    """Parse the first digit sequence as a 32-bit integer; null if absent or on overflow."""
    return extract_first_digits(text).try_cast("int")


def parse_count(text: Column) -> Column:
    """Parse a count with thousands separators as a 32-bit integer; null on overflow."""
    return extract_count_digits(text).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``7`` or ``7.5``. Signs, exponents and spaces yield null."""
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_minutes(text: Column) -> Column:
    """Parse ``99 min`` or ``1h 39m`` into minutes; null for other formats or a zero duration."""
    cleaned = F.replace(text, F.lit(","))
    minutes_only, hours, minutes = (
        F.concat(F.lit("0"), F.regexp_extract(cleaned, _DURATION_PATTERN, group)).cast(
            "int"
        )
        for group in (1, 2, 3)
    )
    return F.nullif(minutes_only + 60 * hours + minutes, F.lit(0))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``, preserving its type."""
    return number - F.pmod(number, F.lit(step))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using exact integer arithmetic, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using exact integer arithmetic, rounding up."""
    return floor_divide(dividend + (divisor - 1), divisor)
