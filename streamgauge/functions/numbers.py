"""Integer arithmetic, seeded random integers, and number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    floor,
    least,
    lit,
    log2,
    lower,
    lpad,
    pmod,
    regexp_extract,
    rint,
    shiftright,
    signum,
    when,
    xxhash64,
)

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"
_NUMBER_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}([+-]?(?:{_DECIMAL_PATTERN}|nan|inf|infinity)){_WHITESPACE_PATTERN}\z"


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given a column or its name."""
    return col(column) if isinstance(column, str) else column


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def floor_to_power_of_two(value: Column | str) -> Column:
    """Round a positive integer down to a power of two. Non-positive values become 0."""
    value = as_column(value)
    exponent = least(rint(log2(value)).cast("int"), lit(62))
    nearest = call_function("shiftleft", lit(1).cast("bigint"), exponent)
    return (
        when(value <= 0, 0)
        .when(nearest > value, shiftright(nearest, 1))
        .otherwise(nearest)
    )


def deterministic_randint(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform pseudorandom integer from 0 to ``bound - 1``.

    The result depends only on the seed, salt and key columns, so it is stable across partitionings
    and task retries. Different salts give independent values.
    """
    return pmod(xxhash64(lit(seed), lit(salt), *key_cols), lit(bound))


def parse_number(text: Column | str) -> Column:
    """Parse an entire string as a decimal number, ``nan`` or ``inf``, returning null otherwise.

    Stricter than a cast, which would also accept ``71.6F`` and hexadecimal.
    """
    number = lower(regexp_extract(text, _NUMBER_PATTERN, 1))
    return when(number.endswith("nan"), float("nan")).otherwise(
        number.try_cast("double")
    )


def two_decimals(value: Column | str) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even.

    The integer part must fit in 63 bits. Spark's own formatting rounds the shortest decimal
    representation instead, so it formats 2.675, which is stored as slightly less, as 2.68.
    """
    value = as_column(value)
    integer_part = floor(F.abs(value))
    fraction = F.abs(value) - integer_part
    scaled = fraction * 100
    # Rounding error of the product above. With 100 = 128 - 32 + 4, each of these steps is exact.
    rounding_error = fraction * 128 - scaled - fraction * 32 + fraction * 4
    tie_breaker = when(scaled % 1 == 0.5, signum(rounding_error) / 4).otherwise(0.0)
    hundredths = rint(scaled + tie_breaker).cast("bigint")
    sign = when(value < 0, "-").otherwise("")
    return concat(
        sign,
        (integer_part + integer_divide(hundredths, 100)).cast("string"),
        lit("."),
        lpad((hundredths % 100).cast("string"), 2, "0"),
    )
