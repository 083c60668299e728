"""Document-level text features, transformed to be approximately normal within each document class."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import code_points

FEATURE_NAMES = (
    "words",
    "word_length",
    "word_variety",
    "short_words",
    "repeated_words",
    "capitals",
    "digits",
    "stops",
    "symbols",
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _SYMBOL = _KINDS = range(6)
_SHORT_WORD = 3


def character_kinds() -> np.ndarray:
    """Build a character class lookup table for the Unicode BMP. The last entry, a symbol, covers all higher planes."""

    def classify(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in ".,":
            return _STOP
        category = unicodedata.category(character)
        return (
            _CAPITAL
            if category == "Lu"
            else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
        )

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def text_statistics(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    """Return one row of finite feature values per text, in :data:`FEATURE_NAMES` order.

    Counts and lengths are log-transformed. Proportions use the arcsine square root transform, which makes their
    variance independent of their mean.
    """
    num_texts = len(texts)
    class_ids = char_classes.take(code_points("".join(texts.to_pylist())), mode="clip")
    flat_indices = (
        np.repeat(np.arange(num_texts) * len(_KINDS), pc.utf8_length(texts).to_numpy())
        + class_ids
    )
    char_counts = (
        np.bincount(flat_indices, minlength=num_texts * len(_KINDS))
        .reshape(num_texts, len(_KINDS))
        .T
    )
    non_space_counts = char_counts.sum(axis=0) - char_counts[_SPACE]

    tokens = pc.utf8_split_whitespace(texts)
    is_non_empty = pc.not_equal(tokens.values, "")
    text_ids = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    encoded = tokens.values.filter(is_non_empty).dictionary_encode()
    text_word_keys = text_ids << 32 | encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).take(encoded.indices).to_numpy()

    def count_per_text(selection: np.ndarray | slice) -> np.ndarray:
        return np.bincount(text_ids[selection], minlength=num_texts)

    word_counts = count_per_text(slice(None))
    distinct_counts = count_per_text(np.diff(np.sort(text_word_keys), prepend=-1) > 0)
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log((non_space_counts + 50) / (word_counts + 10)),
            np.log((distinct_counts + 10) / (word_counts + 10)),
            _arcsine_proportion(
                count_per_text(lengths <= _SHORT_WORD) + 3, word_counts + 10
            ),
            _arcsine_proportion(
                count_per_text(np.diff(text_word_keys, prepend=-1) == 0),
                word_counts + 10,
            ),
            _arcsine_proportion(char_counts[_CAPITAL], non_space_counts + 20),
            _arcsine_proportion(char_counts[_DIGIT], non_space_counts + 20),
            _arcsine_proportion(char_counts[_STOP], non_space_counts + 20),
            _arcsine_proportion(char_counts[_SYMBOL], non_space_counts + 20),
        ]
    )


def _arcsine_proportion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / totals))
