"""Encode texts as token ids using the `tokenizers` library."""

import json
import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhour.llm.arrays import lengths_to_bounds, concat_ranges
from tallyhour.llm.characters import RaggedArray

# Normalizers and pre-tokenizers of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"

# These letters are unchanged by Unicode normalization, and each lowercases to a single character.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Word cache capacity, about 60 MB. No eviction is needed because a process sees the frequent words early.
_REMEMBERED_WORDS = 340_000
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 100


class Encoder:
    """Produces a tokenizer's exact token ids, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must not be null."""
        return _tokenize(self._tokenizer, texts.to_pylist())


class WordEncoder(Encoder):
    """Caching encoder for tokenizers that encode words independently and use an end-of-word suffix.

    Produces the same ids as `Encoder` several times faster by tokenizing each word once and caching it.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known: dict[str, bytes] = {}

        # Fast path: lowercase Latin words can skip normalization and the regex split, which dominate the runtime.
        model = self._tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._for_plain_words = Tokenizer(model)
        self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocab = self._for_plain_words.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(_WORD_END)]
        ] = True

    def encode(self, texts: pa.Array) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        pieces = pc.dictionary_encode(
            pa.concat_arrays(_split_trailing_punctuation(words.dictionary))
        )
        piece_tokens = _take_ragged(
            self._remembered(pieces.dictionary),
            pieces.indices.to_numpy().reshape(2, -1).T.ravel(),
        )
        ids, bounds = _take_ragged(
            RaggedArray(piece_tokens.values, piece_tokens.bounds[::2]),
            words.indices.to_numpy(),
        )
        return RaggedArray(ids, bounds[word_lists.offsets.to_numpy()])

    def _remembered(self, unique_words: pa.Array) -> RaggedArray:
        words = unique_words.to_numpy(zero_copy_only=False)
        encoded_words = np.fromiter(map(self._known.get, words), object, len(words))
        is_lower_latin = pc.match_substring_regex(
            unique_words, f"^[{_LATIN_LETTERS.lower()}]+$"
        ).to_numpy(zero_copy_only=False)
        is_cache_miss = np.equal(encoded_words, None)
        for mask, tokenize in (
            (is_cache_miss & is_lower_latin, self._plain),
            (is_cache_miss & ~is_lower_latin, self._any),
        ):
            ids, bounds = tokenize(words[mask].tolist())
            id_bytes = ids.tobytes()
            encoded_words[mask] = np.array(
                [
                    id_bytes[start:stop]
                    for start, stop in pairwise((bounds * 4).tolist())
                ],
                object,
            )
        self._known.update(
            islice(
                zip(words[is_cache_miss], encoded_words[is_cache_miss]),
                _REMEMBERED_WORDS - len(self._known),
            )
        )
        return RaggedArray(
            np.frombuffer(b"".join(encoded_words), np.uint32),
            lengths_to_bounds(_get_lengths(encoded_words) // 4),
        )

    def _plain(self, words: list[str]) -> RaggedArray:
        ids, _ = _tokenize(
            self._for_plain_words,
            [" ".join(batch) for batch in batched(words, _WORDS_PER_TEXT)],
        )
        return RaggedArray(
            ids, np.insert(np.flatnonzero(self._ends_word[ids]) + 1, 0, 0)
        )

    def _any(self, words: list[str]) -> RaggedArray:
        return _tokenize(self._tokenizer, words)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process so that tasks share its word cache."""
    return (
        WordEncoder(definition)
        if _is_word_independent(json.loads(definition))
        else Encoder(definition)
    )


def _tokenize(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    batches = batched(texts, _TEXTS_PER_CALL)
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), np.uint32),
        lengths_to_bounds(_get_lengths(ids)),
    )


def _is_word_independent(definition: dict) -> bool:
    model = definition["model"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not model.get("dropout")
        and model.get("end_of_word_suffix") == _WORD_END
        and all(
            symbol + _WORD_END in model["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split `Word,` into `word` and `,`, giving the same ids with more cache hits. Other words are left unchanged."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_splittable = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words),
    )
    return [
        pc.if_else(is_splittable, pc.utf8_lower(stems), words),
        pc.if_else(is_splittable, suffixes, ""),
    ]


def _take_ragged(array: RaggedArray, indices: np.ndarray) -> RaggedArray:
    lengths = np.diff(array.bounds).take(indices)
    return RaggedArray(
        array.values.take(concat_ranges(array.bounds.take(indices), lengths)),
        lengths_to_bounds(lengths),
    )


def _get_lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))
