"""Batches of texts as flat numpy arrays, for the work that tasks do on bytes and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers: the output function of SplitMix64."""
    values = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by their total."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each member of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` integers from each of `starts` on, one after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first of a run in which all the keys stay the same."""
    is_first = np.zeros(len(keys[0]), bool)
    is_first[:1] = True
    for key in keys:
        is_first[1:] |= key[1:] != key[:-1]
    return is_first


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts 64-bit hashes, and the sorted hashes.

    Sorting values is several times faster than `argsort`, so each hash carries its position in its
    lowest bits. That leaves only a few out of place, which a merge sort mends in about one pass.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low
    order = tagged.view(np.int64)
    nearly = hashes.take(order)
    if (nearly[1:] >= nearly[:-1]).all():
        return order, nearly
    mended = np.argsort(nearly, kind="stable")
    return order.take(mended), nearly.take(mended)


def concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """`np.concatenate` for arrays of one record type, which it would copy field by field."""
    dtype = parts[0].dtype
    return np.concatenate([part.view(f"V{dtype.itemsize}") for part in parts]).view(
        dtype
    )


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals [start, end) as maximal intervals, in order."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > reach[:-1]
    return starts[is_first], reach[np.roll(is_first, -1)]


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each of `length` positions lies in one of the intervals [start, end)."""
    edges = np.concatenate(
        ([0], np.column_stack(merge_intervals(starts, ends)).ravel(), [length])
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose i-th element is bytes i to i + 7 of the data, the first in the lowest place."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def low_bytes(values: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """The lowest `counts` bytes of each value, or all eight."""
    return values & _LOW_BYTES[np.minimum(counts, 8)]


def range_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of each range of bytes. The data must go on for seven bytes after the last."""
    parts = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = splitmix64(
        low_bytes(parts[starts], lengths) + splitmix64(lengths + (seed << 40))
    )
    long = np.flatnonzero(lengths > 8)
    if len(long):
        n_further = (lengths[long] - 1) // 8
        owner = np.repeat(long, n_further)
        offset = 8 * concat_ranges(1, n_further)
        further = low_bytes(parts[starts[owner] + offset], lengths[owner] - offset)
        further = splitmix64(
            further + splitmix64(hashes[owner] + offset.view(np.uint64))
        )
        hashes[long] = np.add.reduceat(further, counts_to_offsets(n_further)[:-1])
    return hashes


def window_hashes(hashes: np.ndarray, size: int, span: int = 1) -> np.ndarray:
    """Hashes of `size` consecutive symbols at every position, from those of `span` symbols."""
    while span < size:
        step = min(span, size - span)
        hashes = hashes[:-step] * (splitmix64(np.array([span])) | 1) + hashes[step:]
        span += step
    return splitmix64(hashes)


def build_list_array(
    rows: np.ndarray, values: pa.Array, n_rows: int, mask: np.ndarray | None = None
) -> pa.ListArray:
    """A list for each row, from values in the order of their rows. It is null where `mask` holds."""
    offsets = counts_to_offsets(np.bincount(rows, minlength=n_rows)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if mask is None else pa.array(mask)
    )


def iter_batch_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a batch of texts into runs of about `max_bytes`, which bounds the arrays made from them."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    cuts = [
        *np.flatnonzero(
            run_start_mask(counts_to_offsets(lengths)[:-1] // max_bytes)
        ).tolist(),
        len(column),
    ]
    return map(slice, cuts, cuts[1:]) if len(column) else iter([slice(0, 0)])


class TextBuffer:
    """The UTF-8 bytes of some texts in one array, with line breaks before, between and after them."""

    def __init__(
        self, column: pa.Array | pa.ChunkedArray, lower: bool = False, margin: int = 8
    ):
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        raw = b"\n".join([b"\n" * margin, *texts, b"\n" * margin])
        self.raw = raw.lower() if lower else raw
        self.data = np.frombuffer(self.raw, np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = counts_to_offsets(self.lengths + 1)[:-1] + margin + 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each byte position lies."""
        return np.searchsorted(self.starts, positions, "right") - 1


def build_byte_class_table(*classes: bytes) -> bytes:
    """A translation table that numbers the given classes of bytes from 0, and all other bytes last."""
    return bytes(
        next(
            (number for number, members in enumerate(classes) if byte in members),
            len(classes),
        )
        for byte in range(256)
    )


_WHITE_SPACE_CLASS_TABLE = build_byte_class_table(WHITE_SPACE)


class TokenizedTexts:
    """The words of some texts: maximal runs of bytes of one class, except those of class 0."""

    def __init__(self, texts: TextBuffer, classes: bytes = _WHITE_SPACE_CLASS_TABLE):
        self.texts = texts
        kinds = np.frombuffer(texts.raw.translate(classes), np.uint8)
        edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        opening = np.flatnonzero(kinds[edges] != 0)
        self.starts = edges[opening]
        self.ends = edges[opening + 1]
        self.kinds = kinds[self.starts]
        self.firsts = np.searchsorted(self.starts, texts.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word."""
        return range_hashes(self.texts.data, self.starts, self.ends, seed)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of `size` words within one text, in order."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return counts_to_group_ids(n_windows), concat_ranges(self.firsts, n_windows)

    def total_by_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value per word."""
        running = counts_to_offsets(values)
        return running[self.firsts + self.counts] - running[self.firsts]

    def joined(self, keep: np.ndarray) -> pa.Array:
        """For each text, its words for which `keep` holds, joined by single spaces."""
        data = self.texts.data.copy()
        data[self.ends] = SPACE
        kept = data[interval_mask(self.starts[keep], self.ends[keep] + 1, len(data))]
        offsets = counts_to_offsets(
            self.total_by_text((self.ends + 1 - self.starts) * keep)
        )
        spaced = pa.LargeStringArray.from_buffers(
            len(self.counts), pa.py_buffer(offsets), pa.py_buffer(kept)
        )
        return pc.ascii_rtrim(spaced, " ").cast(pa.string())
