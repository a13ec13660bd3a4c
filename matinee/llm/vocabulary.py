"""Encode texts as sequences of 64-bit token IDs for n-gram models.

A token is a run of ASCII punctuation or a run of other non-whitespace characters. Its ID is its hash,
so the vocabulary is open and needs no lookup table. The lowest four bits hold its word shape, which
distinguishes ordinary words from all-caps words, digits and punctuation even for unseen tokens.
"""

from __future__ import annotations

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from matinee.llm.arrays import (
    WHITE_SPACE,
    TextBuffer,
    TokenizedTexts,
    build_byte_class_table,
    concat_ranges,
)

# Special token IDs. They map to no particular string, and each is its own token kind.
START, END, STUTTER = 1, 2, 3
MARKS, NUMBER, CAPITALS, CAPITALISED, PLAIN = SHAPES = range(4, 9)

_KIND_MASK = np.uint64(15)
_BYTE_CLASS_TABLE = build_byte_class_table(WHITE_SPACE, punctuation.encode())
_LETTER_CASE_TABLE = np.frombuffer(
    build_byte_class_table(digits.encode(), ascii_uppercase.encode()), np.uint8
)
_MAX_REPEATED_PHRASE_LENGTH = 3


def encode(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of all texts and the token count of each text."""
    tokens = TokenizedTexts(TextBuffer(texts), _BYTE_CLASS_TABLE)
    hashes = tokens.hashes()
    first_class, last_class = (
        _LETTER_CASE_TABLE[tokens.texts.data[offsets]]
        for offsets in (tokens.starts, tokens.ends - 1)
    )
    shape_masks = {
        MARKS: tokens.kinds == 1,
        NUMBER: (first_class == 0) | (last_class == 0),
        CAPITALS: last_class == 1,
        CAPITALISED: first_class == 1,
    }
    token_ids = hashes & ~_KIND_MASK | np.select(
        list(shape_masks.values()), list(shape_masks), PLAIN
    ).astype(np.uint64)
    token_ids[_detect_repeated_phrases(hashes, concat_ranges(0, tokens.counts))] = (
        STUTTER
    )
    return token_ids, tokens.counts


def get_token_kinds(token_ids: np.ndarray) -> np.ndarray:
    """Return each token's word shape, or START, END or STUTTER for special tokens."""
    return (token_ids & _KIND_MASK).astype(np.uint8)


def _detect_repeated_phrases(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that end three consecutive occurrences of a short phrase.

    Sequences of common words have high probability, so a model would otherwise score such spam well.
    """
    is_repeated = np.zeros(len(hashes), bool)
    for period in range(1, _MAX_REPEATED_PHRASE_LENGTH + 1):
        matches_previous = (hashes == np.roll(hashes, period)) & (positions >= period)
        is_repeated |= np.logical_and.reduce(
            [np.roll(matches_previous, lag) for lag in range(2 * period)]
        )
    return is_repeated
