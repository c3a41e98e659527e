"""Test reversible, format-preserving pseudonymization. All numbers, addresses and keys are synthetic."""

import re
from datetime import datetime
from ipaddress import IPv4Address

import pytest

from tallyhour.execution import session_settings
from tallyhour.llm.feistel import Permutation
from tallyhour.llm.pseudonyms import pseudonymize
from tallyhour.llm.queries import PSEUDONYM_SETTING, pseudonymized_documents, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

KEY = b"a made-up key for the tests"

PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (212) 555-0123",
        "212.555.0123",
        "+1 (100) 555-0123",
        "+44 20 7946 0958",
    ],
    "ipv4": ["192.0.2.55", "0.0.0.0"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01"],
    "email": ["jo.doe_7@example.com", "Jo.Doe_7@Example.com", "x@mail.example.org"],
}


def pseudonymize_texts(spark, texts, key=KEY, **options):
    rows = (
        pseudonymize(documents(spark, list(enumerate(texts))), key, **options)
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(texts, rows))


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def replaced(spark):
    return {
        original: row.text
        for original, row in pseudonymize_texts(
            spark, sum(PII_VALUES.values(), [])
        ).items()
    }


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_permutation_is_invertible_and_shift_has_no_fixed_points(size):
    permutation = Permutation(KEY, "test", size)
    values = list(range(size))
    assert sorted(map(permutation.forward, values)) == values
    assert [
        permutation.backward(permutation.forward(value)) for value in values
    ] == values
    shifted = [permutation.shift(value, 1) for value in values]
    assert sorted(shifted) == values and (
        size == 1 or all(map(int.__ne__, shifted, values))
    )


def test_replaces_each_value_with_valid_pseudonym_of_same_format(replaced):
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in replaced.items()
    )
    for card in PII_VALUES["card"]:
        luhn_terms = [
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(extract_digits(replaced[card])[::-1])
        ]
        assert sum(map(int, "".join(map(str, luhn_terms)))) % 10 == 0
    for iban in (
        replaced[original].replace(" ", "") for original in PII_VALUES["iban"]
    ):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(IPv4Address(replaced[address]) for address in PII_VALUES["ipv4"])


def test_pseudonyms_are_consistent_across_formats(replaced):
    for kind in ("card", "iban", "phone"):
        first, second = (
            extract_digits(replaced[original]) for original in PII_VALUES[kind][:2]
        )
        assert first.endswith(second)
    assert (
        len({replaced[original].lower() for original in PII_VALUES["email"][:2]}) == 1
    )
    formats = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"
    assert (
        len(
            {
                datetime.strptime(replaced[original], fmt)
                for original, fmt in zip(PII_VALUES["date"], formats)
            }
        )
        == 1
    )


def test_detects_pii_in_long_text_and_restores_it_with_key(spark, replaced):
    text = (
        f"{generate_text(1, 50_000)} \U0001f600 é "
        + ", and ".join(replaced)
        + ". At 2024-02-29T10:00"
    )
    (row,) = pseudonymize_texts(spark, [text]).values()

    expected_pii = [
        (kind, value) for kind, values in PII_VALUES.items() for value in values
    ] + [("date", "2024-02-29")]
    assert [
        (kind, text[start:end]) for kind, start, end in row.pii_spans
    ] == expected_pii
    assert [row.text[start:end] for _, start, end in row.pii_spans] == [
        replaced[value] for _, value in expected_pii
    ]
    assert pseudonymize_texts(spark, [row.text], restore=True)[row.text].text == text
    assert pseudonymize_texts(spark, [text], KEY + b"2")[text].text != row.text


def test_invalid_values_and_unselected_kinds_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "x4111111111111111",
        "DE88370400440532013000",
        "666-45-6789",
        "100-555-0123",
    ]
    texts += [
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "2023-02-29",
        "version 4.0",
        "_@example.com",
        "a@b",
    ]
    assert all(
        (row.text, row.pii_spans) == (text, [])
        for text, row in pseudonymize_texts(spark, texts).items()
    )
    assert (
        pseudonymize_texts(spark, ["192.0.2.55"], kinds=["card"])["192.0.2.55"].text
        == "192.0.2.55"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_preserves_edge_case_rows_and_their_columns(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "rewritten", "pii_spans")
    result = pseudonymize(docs, KEY)
    assert collect_row_counts(result.drop("pii_spans")) == collect_row_counts(
        docs.drop("pii_spans")
    )
    assert all(row.pii_spans == [] for row in result.collect())


@pytest.mark.parametrize(
    "arguments", [{"key": b"short"}, {"key": KEY, "kinds": ["name"]}]
)
def test_rejects_short_key_or_unknown_kind(spark, arguments):
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), **arguments)


def test_query_uses_session_secret_and_is_reversible(spark, small_extract):
    with session_settings(spark, {PSEUDONYM_SETTING: KEY.decode()}):
        result = pseudonymized_documents(spark, small_extract)
    texts = collect_by_id(read_table(spark, small_extract, "documents"), "text")
    assert (
        collect_by_id(result, "text")
        != texts
        == collect_by_id(pseudonymize(result, KEY, restore=True), "text")
    )
