"""Integer parsing and exact arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, regexp_substr


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a string as ``integer_type``. Return null if it is not an integer or is out of range."""
    return regexp_substr(text, lit(r"\A-?\d+\z")).try_cast(integer_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double, which loses precision for large values."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two counts, rounding half up on the exact ratio rather than its floating-point approximation."""
    scale = 10**decimals
    return (
        integer_divide(numerator * (2 * scale) + denominator, denominator * 2) / scale
    )


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))
