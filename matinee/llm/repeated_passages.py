"""Substring deduplication: remove all but the first occurrence of each word sequence.

The first pass counts all word windows in a count-min sketch. The sketch never undercounts, so a window
with a count of one is unique, as most are. The second pass groups only the remaining windows by 128-bit
fingerprint and finds the first document containing each. The third pass removes the repeated words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.arrays import (
    TextBuffer,
    TokenizedTexts,
    interval_mask,
    run_start_mask,
    window_hashes,
)
from matinee.llm.blocks import BlockPartitions, assign_shards
from matinee.llm.count_min import CountMin, build_merged_sketch

_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate passages and return (doc_id, n_words, n_removed, kept_text) per row. Other columns are ignored.

    Words are delimited by ASCII whitespace. A word is removed if it is part of a sequence of `window`
    words that also occurs earlier: in a document with a smaller ID, or earlier in the same row. Sequences
    are matched against the original input. `kept_text` is the remaining words, joined by single spaces.

    Null IDs sort last. Rows with the same ID do not precede one another, so duplicate rows get
    the same result. A text with fewer than `window` words keeps all of them.
    """
    blocks = BlockPartitions.of_documents(docs)
    sketch = CountMin(blocks.count, ceiling=2)

    def shard_first_occurrences(
        rows: pa.Table, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        occurrences = _CandidateWindows(rows, window, sketch, counts).sightings()
        return assign_shards(occurrences["high"], sketch.n_shards), occurrences

    def remove_duplicates(
        rows: pa.Table, counts: np.ndarray, occurs_earlier: np.ndarray
    ) -> pa.Table:
        candidates = _CandidateWindows(rows, window, sketch, counts)
        words = candidates.words
        starts = candidates.repeats(occurs_earlier)
        is_removed = interval_mask(starts, starts + window, len(words))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_removed": words.total_by_text(is_removed),
                "kept_text": words.joined(~is_removed),
            }
        )

    counts = build_merged_sketch(
        blocks,
        sketch,
        lambda rows: _hash_word_windows(
            TokenizedTexts(TextBuffer(rows["text"])), window
        ),
    )
    occurs_earlier = blocks.ask(
        shard_first_occurrences,
        _OCCURRENCE_DTYPE,
        _has_earlier_occurrence,
        bool,
        knowing=(counts,),
    )
    return blocks.map(
        remove_duplicates, _RESULT_SCHEMA, knowing=(counts, occurs_earlier)
    )


class _CandidateWindows:
    """A block's windows that the sketch flags as possible duplicates, sorted by fingerprint, ID and position."""

    def __init__(
        self, rows: pa.Table, window: int, sketch: CountMin, counts: np.ndarray
    ):
        self.words = TokenizedTexts(TextBuffer(rows["text"]))
        row_indices, starts = self.words.windows(window)
        high = _hash_word_windows(self.words, window)
        low = _hash_word_windows(self.words, window, seed=1)
        doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        candidates = np.flatnonzero(sketch.look_up(high, counts) > 1)
        candidates = candidates[
            np.lexsort(
                (doc_ids[row_indices[candidates]], low[candidates], high[candidates])
            )
        ]
        self._high = high[candidates]
        self._low = low[candidates]
        self._rows = row_indices[candidates]
        self._starts = starts[candidates]
        self._ids = doc_ids[self._rows]
        self._is_first = run_start_mask(self._high, self._low)

    def sightings(self) -> np.ndarray:
        """Return each distinct window's fingerprint with its minimum document ID in this block."""
        columns = [
            column[self._is_first] for column in (self._high, self._low, self._ids)
        ]
        return np.rec.fromarrays(columns, dtype=_OCCURRENCE_DTYPE)

    def repeats(self, occurs_earlier: np.ndarray) -> np.ndarray:
        """Return the starting word indices of windows that occur earlier in this block or another."""
        window_ids = np.cumsum(self._is_first) - 1
        in_earlier_doc = self._ids > self._ids[self._is_first][window_ids]
        in_same_row = ~run_start_mask(window_ids, self._rows)
        return self._starts[occurs_earlier[window_ids] | in_earlier_doc | in_same_row]


def _hash_word_windows(words: TokenizedTexts, window: int, seed: int = 0) -> np.ndarray:
    return window_hashes(words.hashes(seed), window)[words.windows(window)[1]]


def _has_earlier_occurrence(sightings: np.ndarray) -> np.ndarray:
    """Flag each occurrence whose window also appears in another block with a smaller document ID."""
    order = np.lexsort((sightings["low"], sightings["high"]))
    grouped = sightings[order]
    is_first = run_start_mask(grouped["high"], grouped["low"])
    min_doc_ids = np.minimum.reduceat(grouped["doc_id"], np.flatnonzero(is_first))
    occurs_earlier = np.empty(len(order), bool)
    occurs_earlier[order] = grouped["doc_id"] > min_doc_ids[np.cumsum(is_first) - 1]
    return occurs_earlier
