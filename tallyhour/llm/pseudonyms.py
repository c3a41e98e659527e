"""Keyed, format-preserving pseudonymization of PII such as personal numbers, dates and addresses.

A value is replaced only if it passes checksum, range or calendar validation. Its pseudonym is also
valid and has the same length, separators and case. Equal values map to the same pseudonym across
documents regardless of formatting, and distinct values never collide. No lookup table or shuffle
is needed. Anyone with the key can reverse the replacement.
"""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import with_columns_evaluated_once
from tallyhour.llm.feistel import Permutation
from tallyhour.llm.frames import get_unique_column_name
from tallyhour.llm.tasks import map_texts

MIN_KEY_BYTES = 16

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)

# Valid IPv4 octet values, keyed by digit count.
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_VALID_SSN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")


@dataclass(frozen=True)
class _Cipher:
    """A keyed format-preserving cipher. `step` is 1 to encrypt and -1 to decrypt."""

    key: bytes
    step: int

    def choice(
        self,
        tweak: str,
        values: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable = lambda _: True,
    ) -> list:
        """Map `values` to another valid sequence with one symbol from each alphabet."""

        def unrank(number: int) -> list:
            symbols = []
            for alphabet in reversed(alphabets):
                number, index = divmod(number, len(alphabet))
                symbols.append(alphabet[index])
            return symbols[::-1]

        rank = 0
        for value, alphabet in zip(values, alphabets):
            rank = rank * len(alphabet) + alphabet.index(value)
        permutation = Permutation(self.key, tweak, math.prod(map(len, alphabets)))
        return unrank(
            permutation.shift(rank, self.step, lambda number: is_valid(unrank(number)))
        )

    def characters(
        self, tweak: str, text: str, is_valid: Callable = lambda _: True
    ) -> str:
        """Apply the cipher to `text`, mapping digits to digits and lowercase letters to lowercase letters."""
        alphabets = [
            digits if character.isdigit() else ascii_lowercase for character in text
        ]
        return "".join(
            self.choice(
                tweak, text, alphabets, lambda symbols: is_valid("".join(symbols))
            )
        )


def _normalize_alphanumeric(text: str) -> str:
    return re.sub(r"[^0-9a-z]", "", text.lower())


def _apply_original_format(original: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in `original` with `characters`, preserving case and separators."""
    replacements = iter(characters)
    return re.sub(
        r"[0-9A-Za-z]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        original,
    )


def _compute_luhn_digit(payload: str) -> str:
    weighted_digits = [
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    ]
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _replace_card(found: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""
    number = _normalize_alphanumeric(found[0])
    if _compute_luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + cipher.characters(f"card {number[0]}", number[1:-1])
    return _apply_original_format(found[0], payload + _compute_luhn_digit(payload))


def _replace_iban(found: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code."""
    number = _normalize_alphanumeric(found[0])
    country = number[:2]
    check_digits = number[2:4]
    account = number[4:]
    if _compute_iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.characters(f"iban {country}", account)
    return _apply_original_format(
        found[0], country + _compute_iban_check_digits(country, account) + account
    )


def _replace_ssn(found: re.Match, cipher: _Cipher) -> str | None:
    if not _VALID_SSN.fullmatch(number := _normalize_alphanumeric(found[0])):
        return None
    return _apply_original_format(
        found[0], cipher.characters("ssn", number, _VALID_SSN.fullmatch)
    )


def _is_valid_nanp_number(national_number: str) -> bool:
    """Check that neither the area code nor the exchange code starts with 0 or 1."""
    return national_number[0] > "1" and national_number[3] > "1"


def _replace_phone(found: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymize a phone number, preserving NANP validity and any leading 1, or else the possible country code."""
    number = _normalize_alphanumeric(found[0])
    if found["american"] or re.fullmatch(r"1\d{10}", number):
        prefix = number[:-10]
        national_number = number[-10:]
        if not _is_valid_nanp_number(national_number) and not found[0].startswith("+"):
            return None
        pseudonym = cipher.characters(
            "phone",
            national_number,
            lambda candidate: _is_valid_nanp_number(candidate)
            == _is_valid_nanp_number(national_number),
        )
        return _apply_original_format(found[0], prefix + pseudonym)
    return _apply_original_format(
        found[0], number[:3] + cipher.characters(f"phone {number[:3]}", number[3:])
    )


def _replace_ipv4(found: re.Match, cipher: _Cipher) -> str | None:
    raw_octets = found[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS_BY_LENGTH[len(octet)] for octet in raw_octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.choice("ipv4", octets, alphabets)))


def _replace_date(found: re.Match, cipher: _Cipher) -> str | None:
    separator = found["separator"] or "-"
    field_order = {"-": "Ymd", ".": "dmY", "/": "mdY"}[separator]
    fields = dict(zip(field_order, map(int, found[0].split(separator))))
    try:
        parsed_date = date(fields["Y"], fields["m"], fields["d"])
    except ValueError:
        return None
    (offset,) = cipher.choice(
        "date",
        [(parsed_date - _FIRST_DAY).days],
        [range((_LAST_DAY - _FIRST_DAY).days + 1)],
    )
    return (_FIRST_DAY + timedelta(offset)).strftime(
        separator.join(f"%{field}" for field in field_order)
    )


def _replace_email(found: re.Match, cipher: _Cipher) -> str | None:
    """Pseudonymize an email address, preserving the domain."""
    local_part, _, domain = found[0].partition("@")
    if not _normalize_alphanumeric(local_part):
        return None
    return f"{_apply_original_format(local_part, cipher.characters(f'email {domain.lower()}', _normalize_alphanumeric(local_part)))}@{domain}"


class _PiiFormat(NamedTuple):
    pattern: re.Pattern
    # Returns the pseudonym for a match, or None if the match fails validation.
    replace: Callable[[re.Match, _Cipher], str | None]


def _compile_number_pattern(pattern: str, allowed_suffix: str = "(?!)") -> re.Pattern:
    """Compile `pattern` so that it doesn't match inside a word or a longer dotted or dashed number."""
    return re.compile(
        rf"(?=[\d+(])(?<!\w)(?<!\d[.-])(?:{pattern})(?:(?={allowed_suffix})|(?!\w|[.-]\d))",
        re.ASCII,
    )


_NANP_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_YEAR = r"(?:19|20)\d\d"

# The format of each PII kind. When matches overlap, earlier entries take precedence.
_PII_FORMATS = {
    "email": _PiiFormat(
        re.compile(
            r"(?<![\w.+-])[\w.+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
            re.ASCII,
        ),
        _replace_email,
    ),
    "iban": _PiiFormat(
        re.compile(
            r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{0,3}\d)\b",
            re.ASCII,
        ),
        _replace_iban,
    ),
    "phone": _PiiFormat(
        _compile_number_pattern(
            rf"(?P<american>{_NANP_PHONE})|\+[1-9](?:[ ()-]{{0,2}}\d){{7,14}}"
        ),
        _replace_phone,
    ),
    "card": _PiiFormat(
        _compile_number_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})"
        ),
        _replace_card,
    ),
    "ssn": _PiiFormat(_compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _replace_ssn),
    "ipv4": _PiiFormat(
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _replace_ipv4
    ),
    "date": _PiiFormat(
        _compile_number_pattern(
            rf"{_YEAR}-\d\d-\d\d|\d\d(?P<separator>[./])\d\d(?P=separator){_YEAR}",
            r"T\d",
        ),
        _replace_date,
    ),
}

PII_KINDS = tuple(_PII_FORMATS)


def pseudonymize(
    docs_df: DataFrame,
    key: bytes,
    kinds: Sequence[str] = PII_KINDS,
    text_col: str = "text",
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize the given `kinds` of PII in each full text and record the matches in `pii_spans`.

    Each span has a `kind` and 0-based character offsets `start` and `end` (exclusive), which apply
    to both the input and output text. Dates from 1900 to 2099 are matched as `2024-12-31`,
    `31.12.2024` or `12/31/2024`. Set `restore` to reverse pseudonyms created with the same key.

    Returns one row per input row, including duplicates. Null text stays null and, like text without
    PII, has no spans. An existing `pii_spans` column is overwritten and all other columns are kept.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    if unknown_kinds := set(kinds) - set(PII_KINDS):
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; known are {list(PII_KINDS)}"
        )
    cipher = _Cipher(key, -1 if restore else 1)
    selected_kinds = [kind for kind in PII_KINDS if kind in kinds]

    def rewrite_batch(texts: list[bytes]) -> list[tuple]:
        return [_replace_pii(text, cipher, selected_kinds) for text in texts]

    # Send only texts that could contain PII to the Python workers, and return only those that changed.
    text = F.col(text_col)
    result_col = get_unique_column_name(docs_df, "rewritten")
    schema = "text binary, spans array<struct<kind: string, start: int, end: int>>"
    rewritten_df = with_columns_evaluated_once(
        docs_df,
        **{
            result_col: map_texts(
                rewrite_batch, F.when(text.rlike("[0-9@]"), text), schema
            )
        },
    )
    new_text = F.coalesce(F.col(result_col).text.cast("string"), text)
    return rewritten_df.withColumns(
        {text_col: new_text, "pii_spans": F.col(result_col).spans}
    ).drop(result_col)


def _replace_pii(
    encoded: bytes, cipher: _Cipher, kinds: Sequence[str]
) -> tuple[bytes | None, list[tuple]]:
    text = encoded.decode(errors="surrogateescape")
    replaced_mask = bytearray(len(text))
    replacements = []
    for kind in kinds:
        for found in _PII_FORMATS[kind].pattern.finditer(text):
            start, end = found.span()
            if not any(replaced_mask[start:end]) and (
                pseudonym := _PII_FORMATS[kind].replace(found, cipher)
            ):
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
    if not replacements:
        return None, []

    segments, spans, prev_end = [], [], 0
    for start, end, kind, pseudonym in sorted(replacements):
        segments += text[prev_end:start], pseudonym
        spans.append((kind, start, end))
        prev_end = end
    return "".join([*segments, text[prev_end:]]).encode(errors="surrogateescape"), spans
