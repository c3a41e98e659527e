"""Small synthetic test corpora built from made-up words."""

import random
from itertools import product

from tallyhour.execution import create_local_df
from tallyhour.schemas import BIGINT, STRING, columns

DOCUMENT_SCHEMA = columns(doc_id=BIGINT, text=STRING, lang=STRING, source=STRING)


def build_vocabulary(syllables):
    return [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables.split(), repeat=length)
    ]


WORDS = build_vocabulary("ka lo mi ren tu sa vo ne dal pi")


def generate_text(seed, num_words=80, vocabulary=WORDS):
    """Generate sentences of random words, deterministically for a given seed."""
    sampled_words = random.Random(seed).choices(vocabulary, k=num_words)
    return " ".join(
        f"{' '.join(sampled_words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    return create_local_df(
        spark, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def table(spark, rows, **types):
    return create_local_df(
        spark, [dict(zip(types, row)) for row in rows], columns(**types)
    )


def with_conflicting_columns(docs_df, *names):
    """Add string columns whose names collide with the operators' internal or output columns."""
    internal_names = "id key copy part position plan size score fingerprint label features tokens found count root bucket"
    extra_cols = [
        name
        for name in dict.fromkeys([*internal_names.split(), *names])
        if name not in docs_df.columns
    ]
    return docs_df.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_cols])


def collect_by_id(df, value_col, id_col="doc_id"):
    return {row[id_col]: row[value_col] for row in df.collect()}


# Nulls in every column, empty and blank texts, a very long text, unusual characters, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "xx", "a"),
    (902, " \t\n", "xx", None),
    (903, generate_text(903, 120_000), "xx", "a"),
    (904, "İ́ ǅ \U0001d400\U0001f600 中文\x00 <|endoftext|>", None, "b"),
    (905, generate_text(905), "xx", "b"),
    (905, generate_text(905), "xx", "b"),
    (905, generate_text(906), "xx", "b"),
    (None, generate_text(907), "xx", "b"),
]
