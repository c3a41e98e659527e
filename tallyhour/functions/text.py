"""Exact string matching and numeric parsing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhour.schemas import COUNT_TYPE

_JSON_INTEGER = r"-?(?:0|[1-9]\d*)"
JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Strings up to this many bytes are cheaper to shuffle than to hash.
_SHORT_TEXT_BYTES = 256


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of `text` matches `pattern`. Unlike `^...$`, this doesn't ignore a trailing newline."""
    return text.rlike(rf"(?d)\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that characters such as the Kelvin sign aren't mapped to ASCII."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def to_comparison_key(text: Column) -> Column:
    """Return a compact equality key: `text` prefixed with `=` if it is short, otherwise its SHA-256 hash."""
    return F.when(
        F.octet_length(text) > _SHORT_TEXT_BYTES, F.sha2(text, 256)
    ).otherwise(F.concat(F.lit("="), text))


def parse_id(text: Column) -> Column:
    """Parse a JSON number (rounded half to even) or boolean as a 32-bit integer; return null for anything else."""
    magnitude = F.abs(text.try_cast("double"))
    # Past the first decimal place, rounding depends only on whether any nonzero digit follows, at any position.
    shortened = F.regexp_replace(text, r"(\.\d)0*+\d++\z", r"$1\1")
    # Check the magnitude first to avoid decimal arithmetic on extreme exponents such as 1e-999999999.
    rounded = F.when(magnitude < 0.25, 0).when(
        magnitude < 2.0**32,
        F.bround(shortened.try_cast("decimal(38,27)")).try_cast("int"),
    )
    return (
        F.when(is_full_match(text, _JSON_INTEGER), text.try_cast("int"))
        .when(is_full_match(text, JSON_NUMBER), rounded)
        .when(text == "true", 1)
        .when(text == "false", 0)
    )


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double; return null for anything else."""
    return F.when(is_full_match(text, JSON_NUMBER), text.try_cast("double"))


def parse_digits(text: Column, integer_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as `integer_type`; return null on invalid input or overflow."""
    return F.when(is_full_match(text, r"-?\d+"), text.try_cast(integer_type))


def parse_count(text: Column) -> Column:
    """Parse 1 to 38 ASCII digits with an optional minus sign as `COUNT_TYPE`; return null for anything else."""
    return F.when(is_full_match(text, r"-?\d{1,38}"), text.try_cast(COUNT_TYPE))
