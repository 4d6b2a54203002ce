"""Strict string parsers. Each returns null for malformed or out-of-range input.

Spark's built-in casts are too lenient for validation: they accept '2024' as a timestamp and '1.5d'
as a number. Input must therefore match a regex first, and the cast then checks the range and
calendar validity. Leading and trailing spaces are always ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"(?:{_YEAR}-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]?/[0-9][0-9]?/{_YEAR})"
_TIME = r"[0-9][0-9]?:[0-9][0-9](?::[0-9][0-9](?:\.[0-9]++)?)?"

_LONG_LIMIT = 2.0**63

# Integers beyond 64 bits are stored as digit blocks. 18 blocks of 18 digits fit the largest double.
_BLOCK_DIGITS = 18
_BLOCK_BASE = 10**_BLOCK_DIGITS
_NUM_BLOCKS = 18


def parse_integer(text: Column, data_type: str) -> Column:
    return _trim_if_matches(text, _INTEGER).try_cast(data_type)


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal, rounding half away from zero before the range check."""
    number = _trim_if_matches(text, _NUMBER)
    # Extreme exponents, as in '0e99' or '1e2147483647', fail or even crash the decimal cast.
    magnitude = F.when(F.lower(text).contains("e"), F.abs(number.try_cast("double")))
    return (
        F.when(magnitude < 1e-38, "0")
        .when(magnitude > 1e38, None)
        .otherwise(number)
        .try_cast(data_type)
    )


def parse_double(text: Column) -> Column:
    """Parse a double. NaN and infinity literals are accepted, but overflow returns null."""
    number = _trim_if_matches(text, _NUMBER).try_cast("double")
    return F.coalesce(
        F.when(F.abs(number) < float("inf"), number),
        _trim_if_matches(text, _INFINITY).try_cast("double"),
        F.when(_matches(text, r"[+-]?(?i:nan)"), float("nan")),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or M/d/yyyy format."""
    return _normalize_date_order(_trim_if_matches(text, _DATE)).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a date as in `parse_date`, optionally followed by a space or T and H:mm[:ss[.S...]].

    Fractional seconds are rounded to the nearest microsecond.
    """
    truncated = _normalize_date_order(
        _trim_if_matches(text, f"{_DATE}(?:[ T]{_TIME})?")
    ).try_cast("timestamp_ntz")
    rounds_up = text.contains(".") & text.rlike(r"\.[0-9]{6}[5-9]")
    return truncated + rounds_up.cast("int") * F.expr("INTERVAL 1 MICROSECOND")


def parse_nearest_double(text: Column) -> Column:
    """Parse a double for integer repair: null if malformed, infinite for 'inf' or overflow."""
    return _trim_if_matches(text, f"{_NUMBER}|{_INFINITY}").try_cast("double")


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null if the result does not fit in 64 bits."""
    return F.when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("bigint")
    )


def truncate_to_digits(number: Column) -> Column:
    """Truncate a finite double of any magnitude toward zero and format it as an exact integer."""
    sign = F.when(number < 0, "-").otherwise("")
    large_digits = F.when(
        F.abs(number) < float("inf"),
        F.concat(sign, _format_large_double(F.abs(number))),
    )
    return F.coalesce(truncate_to_long(number).cast("string"), large_digits)


def _format_large_double(magnitude: Column) -> Column:
    """Format a double >= 2^63 exactly, since Spark emits only 17 significant digits.

    The value is losslessly halved until it fits a long, then doubled back in decimal digit blocks.
    """
    shift = F.floor(F.log2(magnitude)).try_cast("int") - 58
    mantissa = (magnitude / F.pow(F.lit(2.0), shift)).try_cast("bigint")
    blocks = F.aggregate(
        F.sequence(F.lit(1), shift),
        F.array_append(
            F.array_repeat(F.lit(0).cast("bigint"), _NUM_BLOCKS - 1), mantissa
        ),
        lambda number, _: _double_blocks(number),
    )
    digits = F.transform(
        blocks, lambda block: F.lpad(block.cast("string"), _BLOCK_DIGITS, "0")
    )
    return F.ltrim(F.array_join(digits, ""), F.lit("0"))


def _double_blocks(blocks: Column) -> Column:
    def double_block(block: Column, index: Column) -> Column:
        carry = F.when(F.get(blocks, index + 1) >= _BLOCK_BASE // 2, 1).otherwise(0)
        return block * 2 % _BLOCK_BASE + carry

    return F.transform(blocks, double_block)


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"^ *+(?:{pattern}) *+\z"))


def _trim_if_matches(text: Column, pattern: str) -> Column:
    return F.when(_matches(text, pattern), F.trim(text))


def _normalize_date_order(text: Column) -> Column:
    return F.regexp_replace(text, r"^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
