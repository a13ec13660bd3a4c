"""Wu-Manber (1994) multi-pattern search, vectorized by advancing many cursors through the text at once."""

from __future__ import annotations

import numpy as np

from matinee.llm.arrays import (
    sliding_uint64_view,
    low_bytes,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

# A table's maximum shift is bounded by its shortest pattern, so short patterns get separate tables.
_TABLE_WIDTHS = (2, 6, 12, 24, 40)
_BYTES_PER_CURSOR = 512
_MAX_COMPARISONS = 1 << 20


class PatternSet:
    """A searchable set of patterns of two or more bytes, given as ranges of one array.

    That array and every searched text must have eight bytes of padding after the last possible match.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        table_ids = np.searchsorted(_TABLE_WIDTHS, lengths, "right")
        groups = [
            np.flatnonzero(table_ids == table_id) for table_id in np.unique(table_ids)
        ]
        self._tables = [
            _ShiftTable(data, starts, group, min(lengths[group].min(), 64))
            for group in groups
        ]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            positions, bucket_starts, bucket_sizes = table.candidates(text)
            split_points = np.flatnonzero(
                run_start_mask(counts_to_offsets(bucket_sizes)[:-1] // _MAX_COMPARISONS)
            )[1:]
            for batch_positions, starts, sizes in zip(
                *(
                    np.split(array, split_points)
                    for array in (positions, bucket_starts, bucket_sizes)
                )
            ):
                matches.append(
                    self._confirm(
                        text,
                        np.repeat(batch_positions, sizes),
                        table.patterns[concat_ranges(starts, sizes)],
                    )
                )
        positions, patterns = np.concatenate(matches, axis=1)
        return positions, patterns

    def _confirm(
        self, text: np.ndarray, positions: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        """Verify candidate matches eight bytes at a time, dropping each at its first mismatch."""
        pattern_words = sliding_uint64_view(self._data)
        text_words = sliding_uint64_view(text)
        starts = self._starts[patterns]
        lengths = self._lengths[patterns]
        is_match = positions + lengths <= len(text_words)
        pending, offset = np.flatnonzero(is_match), 0
        while len(pending):
            n_remaining = lengths[pending] - offset
            difference = (
                pattern_words[starts[pending] + offset]
                ^ text_words[positions[pending] + offset]
            )
            is_match[pending] = low_bytes(difference, n_remaining) == 0
            pending = pending[is_match[pending] & (n_remaining > 8)]
            offset = offset + 8
        return np.stack((positions[is_match], patterns[is_match]))


class _ShiftTable:
    """The shift table and hash buckets for the first `width` bytes of a group of patterns."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, patterns: np.ndarray, width: int
    ):
        self._block = min(8, (int(width) + 2) // 2)
        self._last_block = int(width) - self._block
        self._n_bits = min(
            max((8 * len(patterns) * (self._last_block + 1)).bit_length(), 12), 24
        )
        words = sliding_uint64_view(data)
        starts = starts[patterns]
        self._shifts = np.full(1 << self._n_bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._block_hashes(words[starts + offset])] = (
                self._last_block - offset
            )
        buckets = self._buckets(words, starts)
        order = np.argsort(buckets)
        self.patterns = patterns[order]
        self._sorted_buckets = buckets[order]

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate match positions, each with the start and size of its bucket in `patterns`."""
        words = sliding_uint64_view(text)
        last_blocks = words[self._last_block :]
        cursors = np.arange(0, len(last_blocks), _BYTES_PER_CURSOR)
        stops = np.minimum(cursors + _BYTES_PER_CURSOR, len(last_blocks))
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(last_blocks[cursors])]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        positions = np.concatenate(zero_shift_positions)
        buckets = self._buckets(words, positions)
        bucket_starts = np.searchsorted(self._sorted_buckets, buckets)
        has_bucket = self._sorted_buckets.take(bucket_starts, mode="clip") == buckets
        bucket_ends = np.searchsorted(
            self._sorted_buckets, buckets[has_bucket], "right"
        )
        return (
            positions[has_bucket],
            bucket_starts[has_bucket],
            bucket_ends - bucket_starts[has_bucket],
        )

    def _block_hashes(self, words: np.ndarray) -> np.ndarray:
        return (
            low_bytes(words, self._block) * 0x9E3779B97F4A7C15 >> 64 - self._n_bits
        ).view(np.int64)

    def _buckets(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bucket keys, with the last block's hash in the high bits and the first block's in the low bits."""
        suffixes = self._block_hashes(words[starts + self._last_block])
        prefixes = splitmix64(low_bytes(words[starts], self._block)) >> 32
        return suffixes << 32 | prefixes.view(np.int64)
