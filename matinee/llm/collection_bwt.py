"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of string collections.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013), with the LCP extension of Cox, Garofalo,
Rosone and Sciortino (2016). Suffixes are never compared directly. Each pass processes one column of
symbols, from right to left, and inserts the next longer suffix of every string into the sorted index.

Intermediate results are spilled to a file between passes. Each pass reads that file sequentially and
writes the next, one collection at a time, so only one collection's arrays are in memory at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from matinee.sources.storage import resolve_task_filesystem

END_MARKER = 0

# One row per suffix, in sorted order: the preceding symbol, the LCP length with the previous row,
# and the start position, encoded as column * number of strings + string index.
_INDEX_SCHEMA = pa.schema(
    [("bwt", pa.int32()), ("lcp", pa.uint16()), ("suffix", pa.int32())]
)


def build_indexes(
    collections: Sequence[np.ndarray], scratch_path: str
) -> Iterator[list[np.ndarray]]:
    """Yield the [bwt, lcp, suffix] arrays for each collection, in order.

    A collection is a matrix of positive symbols with one string per row; all have the same width.
    Each string ends in a unique end marker. The markers sort first, by string index, and are all
    stored as `END_MARKER`. Spill files go in a temporary subfolder of `scratch_path`, deleted afterwards.
    """
    fs, base_dir = resolve_task_filesystem(scratch_path)
    spill_dir = f"{base_dir}/{uuid.uuid4().hex}"

    def write_spill(pass_id: int, indexes: Iterable[list[np.ndarray]]) -> None:
        with fs.open_output_stream(f"{spill_dir}/{pass_id}") as file, pa.ipc.new_stream(
            file, _INDEX_SCHEMA
        ) as writer:
            for index in indexes:
                writer.write_batch(pa.record_batch(index, _INDEX_SCHEMA))

    def consume_spill(pass_id: int) -> Iterator[list[np.ndarray]]:
        with fs.open_input_stream(f"{spill_dir}/{pass_id}") as file:
            for batch in pa.ipc.open_stream(file):
                yield [column.to_numpy() for column in batch.columns]
        fs.delete_file(f"{spill_dir}/{pass_id}")

    width = collections[0].shape[1]
    fs.create_dir(spill_dir)
    try:
        write_spill(width, map(_init_index, collections))
        for column in reversed(range(width)):
            pending = zip(consume_spill(column + 1), collections)
            write_spill(
                column,
                (_insert_column(*index, strings, column) for index, strings in pending),
            )
        yield from consume_spill(0)
    finally:
        fs.delete_dir(spill_dir)


def _init_index(strings: np.ndarray) -> list[np.ndarray]:
    suffixes = np.arange(len(strings), dtype=np.int32) + strings.size
    return [
        strings[:, -1].astype(np.int32),
        np.zeros(len(strings), np.uint16),
        suffixes,
    ]


def _insert_column(
    bwt: np.ndarray,
    lcp: np.ndarray,
    suffix_array: np.ndarray,
    strings: np.ndarray,
    column: int,
) -> list[np.ndarray]:
    """Insert the suffixes starting at `column` into an index of all shorter suffixes."""
    n_strings = len(strings)
    # Last-to-first (LF) mapping: prepending its BWT symbol to the suffix in row source_rows[r] gives
    # the r-th suffix after the end markers. The new suffixes extend those from the previous pass.
    sort_keys = np.sort(bwt.astype(np.int64) << 32 | np.arange(len(bwt)))
    source_rows = sort_keys & 0xFFFFFFFF
    ranks = np.flatnonzero((suffix_array < (column + 2) * n_strings)[source_rows])
    new_suffixes = suffix_array[source_rows[ranks]] - n_strings
    new_symbols = (
        strings[new_suffixes - column * n_strings, column - 1] if column else END_MARKER
    )

    is_old = np.ones(len(bwt) + n_strings, bool)
    is_old[n_strings + ranks] = False
    updated_index = []
    for old, new in ((bwt, new_symbols), (lcp, 0), (suffix_array, new_suffixes)):
        merged = np.empty(len(is_old), old.dtype)
        merged[is_old], merged[n_strings + ranks] = old, new
        updated_index.append(merged)

    # Only inserted rows and the rows directly after them need an LCP update. If adjacent suffixes start
    # with the same symbol, their LCP is 1 plus that of their source rows (the range minimum between
    # those rows). If they start with different symbols, the LCP is already 0.
    affected = np.concatenate((ranks, ranks + 1))
    affected = affected[(affected > 0) & (affected < len(sort_keys))]
    affected = affected[sort_keys[affected] >> 32 == sort_keys[affected - 1] >> 32]
    updated_index[1][n_strings + affected] = 1 + _range_minima(
        lcp, source_rows[affected - 1] + 1, source_rows[affected] + 1
    )
    return updated_index


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range [start, end) using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    sparse_table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    sparse_table[0] = values
    for level in range(1, len(sparse_table)):
        half = 1 << level - 1
        n_ranges = len(values) - (1 << level) + 1
        prev_minima = sparse_table[level - 1]
        np.minimum(
            prev_minima[:n_ranges],
            prev_minima[half : half + n_ranges],
            out=sparse_table[level, :n_ranges],
        )
    return np.minimum(
        sparse_table[levels, starts], sparse_table[levels, ends - (1 << levels)]
    )
