"""Strict parsing of JSON objects with Spark's built-in parser.

`from_json` is permissive: it accepts single quotes and NaN, returns partial results for malformed
documents, and ignores anything after the first value, so two concatenated events would be counted
as one. This module accepts a string only if it is exactly one strict JSON object.

`from_json` also converts numbers to strings via double. This module preserves the original literals.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhour.functions.text import JSON_NUMBER
from tallyhour.schemas import STRING, columns

# Randomized so that input data cannot spoof these names.
SENTINEL_FIELD = f"s{secrets.token_hex(6)}"
_CORRUPT_RECORD_COL = f"d{SENTINEL_FIELD}"
_NUMBER_START = f"<{SENTINEL_FIELD}"
_NUMBER_END = f"{SENTINEL_FIELD}>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}

_WHITESPACE = " \t\r\n"
_EMPTY_OBJECT = rf"\A[{_WHITESPACE}]*+\{{[{_WHITESPACE}]*+\}}"

# From the end of the previous match, skip strings, punctuation and integers that round-trip through the parser,
# then capture the next potentially lossy number. Java runs `(?>x+)` in a tighter loop than `x++`.
_SAFE_TOKEN = r'(?>[^"0123456789-]+)|"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"|(?:-?[1-9]\d{0,17}+|0)(?![.eE\d])'
_LOSSY_NUMBER = rf"\G((?:{_SAFE_TOKEN})*+)({JSON_NUMBER})(?=[{_WHITESPACE}]*+[,\]}}])"

# Most inputs have no lossy numbers. As a cheaper pre-check, look wherever a value could start, even inside strings.
_VALUE_START = rf"[:,\[](?=[-0123456789{_WHITESPACE}])[{_WHITESPACE}]*+"
_LOSSY_NUMBER_HINT = rf"{_VALUE_START}(?:-0|-?(?>\d+)(?:[.eE][-+eE\d]++|(?<=\d{{19}})))[{_WHITESPACE},\]}}]"

_ESCAPED_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"


def add_sentinel_field(text: Column) -> Column:
    """Insert `SENTINEL_FIELD` before the final brace of `text`.

    The sentinel parses as a top-level field only if that brace closes the object that starts the string.
    """
    trimmed = (
        F.when(text.endswith("}"), text)
        .otherwise(F.btrim(text, F.lit(_WHITESPACE)))
        .cast("binary")
    )
    comma = F.when(
        text.startswith('{"') | ~text.rlike(_EMPTY_OBJECT), F.lit(b",")
    ).otherwise(F.lit(b""))
    prefix = F.substring(trimmed, 1, F.length(trimmed) - 1)
    return F.concat(
        prefix,
        comma,
        F.lit(f'"{SENTINEL_FIELD}":true '.encode()),
        F.substring(trimmed, -1, 1),
    ).cast("string")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct with the fields of `schema`. They are reliable only if `is_valid_object` is true."""
    return F.from_json(
        add_sentinel_field(text), with_validation_fields(schema), _STRICT_JSON_OPTIONS
    )


def with_validation_fields(schema: StructType) -> StructType:
    """Add the sentinel and corrupt-record fields to `schema`, giving the result type of `parse_object`."""
    return StructType(
        [
            *schema,
            StructField(SENTINEL_FIELD, BooleanType()),
            StructField(_CORRUPT_RECORD_COL, STRING),
        ]
    )


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Like `parse_object`, but parse the named top-level fields of any type. Read them with `get_field_text`."""
    with_quoted_numbers = F.regexp_replace(
        add_sentinel_field(text), _LOSSY_NUMBER, f'$1"{_NUMBER_START}$2{_NUMBER_END}"'
    )
    prepared = F.when(text.rlike(_LOSSY_NUMBER_HINT), with_quoted_numbers).otherwise(
        add_sentinel_field(text)
    )
    return F.from_json(
        prepared,
        with_validation_fields(columns(**dict.fromkeys(field_names, STRING))),
        _STRICT_JSON_OPTIONS,
    )


def get_field_text(parsed: Column, name: str) -> Column:
    """Return a field from `parse_fields`: strings unquoted, other values as JSON with numeric literals preserved."""
    text = unmarked = parsed[name]
    for marker in (f'"{_NUMBER_START}', f'{_NUMBER_END}"', _NUMBER_START, _NUMBER_END):
        unmarked = F.replace(unmarked, F.lit(marker))
    return F.when(text.contains(_NUMBER_START), unmarked).otherwise(text)


def is_valid_object(parsed: Column) -> Column:
    """Return whether `parsed` came from exactly one strict JSON object; never null."""
    return parsed[SENTINEL_FIELD].isNotNull() & parsed[_CORRUPT_RECORD_COL].isNull()


def get_field_if_valid(parsed: Column, name: str) -> Column:
    """Return the result of `get_field_text`, or null if `parsed` is not a valid object."""
    return F.when(is_valid_object(parsed), get_field_text(parsed, name))


def unescape_surrogate_pairs(json_text: Column) -> Column:
    """Unescape characters above U+FFFF, such as emoji, which Spark escapes when it copies nested JSON."""
    tokens = F.regexp_extract_all(
        json_text, F.lit(rf"(?s){_ESCAPED_SURROGATE_PAIR}|\\.?|[^\\]+"), 0
    )

    def decode_pair(token: Column) -> Column:
        return F.when(
            token.rlike(f"^{_ESCAPED_SURROGATE_PAIR}"),
            F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE"),
        )

    unescaped = F.array_join(
        F.transform(tokens, lambda token: F.coalesce(decode_pair(token), token)), ""
    )
    return F.when(json_text.contains("\\uD"), unescaped).otherwise(json_text)
