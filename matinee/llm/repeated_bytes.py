"""Suffix-array deduplication: remove all occurrences of every long substring repeated in a corpus.

A corpus-wide suffix array does not fit in one task, and column-wise construction needs short strings.
Texts are therefore split into overlapping pieces, partitioned so that identical windows share a shard:

1. A window's *seed* is its minimizer: the half-length substring with the smallest hash. Identical windows
   have the same seed at the same offset. A piece is a run of consecutive windows that share a seed.
2. Pieces with a unique seed cannot contain a duplicate. The rest are shuffled to their seed's shard.
3. Each shard builds the suffix and LCP arrays of its pieces (see `collection_bwt`). Pieces are
   aligned on their seeds, so identical windows split into the same 8-byte symbols.

A hot seed, one that occurs in many different contexts, would skew its shard. Its windows are counted
individually instead, and the duplicate candidates are partitioned by window hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from matinee.llm import arrays
from matinee.llm.arrays import TextBuffer, run_start_mask
from matinee.llm.blocks import BlockPartitions, assign_shards
from matinee.llm.collection_bwt import build_indexes
from matinee.llm.count_min import CountMin, build_merged_sketch
from matinee.sources.scratch import scratch_path
from matinee.sources.storage import Folder

_UNIQUE, _SHARED, _CROWDED = range(3)

_RUN_DTYPE = np.dtype(
    [
        ("start", "<i8"),
        ("n_windows", "<i8"),
        ("anchor", "<i8"),
        ("route", "<u8"),
        ("lot", "<u4"),
    ]
)
_SEED_DTYPE = np.dtype([("hash", "<u8"), ("n_pieces", "<u4"), ("least_lot", "<u4")])
_EXTENT_DTYPE = np.dtype([("start", "<u2"), ("end", "<u2")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_WINDOWS_PER_STEP = 1 << 15
_NO_ANCHOR = 0xFFFF
_PIECES_PER_COLLECTION = 2048


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, max_pieces_per_seed: int = 8192
) -> DataFrame:
    """Remove repeated substrings and return (doc_id, n_bytes, removed, kept) per row. Other columns are ignored.

    A UTF-8 byte is removed if it is part of a `min_length`-byte substring that also occurs at another
    position in any row. Substrings may overlap but never span texts, and are matched against the original
    input. `removed` lists the maximal removed ranges. `kept` is the remainder, as binary, because a range
    may end in the middle of a character.

    IDs do not affect matching and may be null. Duplicate rows count as repeats of each other, and a text
    shorter than `min_length` is unchanged. `max_pieces_per_seed` affects the execution plan, not the result.
    """
    if not 16 <= min_length <= 10_000:
        raise ValueError(f"min_length must lie between 16 and 10000, not {min_length}")
    blocks = BlockPartitions.of_documents(docs)
    scratch_uri = Folder(
        docs.sparkSession, scratch_path(docs.sparkSession, "suffixes")
    ).uri
    job = _SubstringDedupJob(
        min_length, max_pieces_per_seed, CountMin(blocks.count, ceiling=2), scratch_uri
    )
    seed_classes = blocks.ask(job.list_seeds, _SEED_DTYPE, job.judge_seeds, np.uint8)
    counts = build_merged_sketch(
        blocks, job.sketch, job.crowded_window_hashes, knowing=(seed_classes,)
    )
    extents = blocks.ask(
        job.list_pieces,
        job.piece_type,
        job.find_repeats,
        _EXTENT_DTYPE,
        knowing=(seed_classes, counts),
    )
    return blocks.map(
        job.cut_out, _RESULT_SCHEMA, knowing=(seed_classes, counts, extents)
    )


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The per-block and per-shard deduplication stages, in execution order."""

    length: int
    max_pieces_per_seed: int
    sketch: CountMin
    folder: str

    @property
    def lead(self) -> int:
        """Offset of the seed within a piece, leaving room for the longest window prefix that can precede it."""
        return -(-(self.length - self.length // 2) // 8) * 8

    @property
    def width(self) -> int:
        return (self.lead + self.length) // 8 * 8 + 8

    @property
    def piece_type(self) -> np.dtype:
        """Record dtype of a piece. Its windows start at offsets `first` to `last`; bytes outside them are zero."""
        bounds = [("first", "<u2"), ("last", "<u2")]
        return np.dtype(
            [
                ("route", "<u8"),
                ("bytes", "u1", self.width),
                *bounds,
                ("n_copies", "<u4"),
            ]
        )

    def list_seeds(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        runs = self._runs(self._texts(rows))
        seeds, _ = _aggregate_seeds(runs["route"], np.ones(len(runs)), runs["lot"])
        return assign_shards(seeds["hash"], self.sketch.n_shards), seeds

    def judge_seeds(self, seeds: np.ndarray) -> np.ndarray:
        totals, inverse = _aggregate_seeds(
            seeds["hash"], seeds["n_pieces"], seeds["least_lot"]
        )
        # Identical pieces share a content hash (`lot`), so a low minimum suggests many distinct pieces.
        is_high_cardinality = (
            totals["least_lot"] <= 0xFFFFFFFF // self.max_pieces_per_seed
        )
        is_hot = is_high_cardinality & (totals["n_pieces"] > self.max_pieces_per_seed)
        return np.select(
            [is_hot, totals["n_pieces"] > 1], [_CROWDED, _SHARED], _UNIQUE
        )[inverse]

    def crowded_window_hashes(
        self, rows: pa.Table, seed_classes: np.ndarray
    ) -> np.ndarray:
        if _CROWDED not in seed_classes:
            return np.empty(0, np.uint64)
        return self._suspects(self._texts(rows), seed_classes)[1]["route"]

    def list_pieces(
        self, rows: pa.Table, seed_classes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = self._texts(rows)
        runs, piece_ids = self._candidates(texts, seed_classes, counts)
        _, first_indices, n_copies = np.unique(
            piece_ids, return_index=True, return_counts=True
        )
        runs = runs[first_indices]
        pieces = np.empty(len(first_indices), self.piece_type)
        origins = runs["anchor"] - self.lead
        columns = np.arange(self.width, dtype=np.uint16)
        pieces["route"], pieces["n_copies"], pieces["first"] = (
            runs["route"],
            n_copies,
            runs["start"] - origins,
        )
        pieces["last"] = pieces["first"] + runs["n_windows"] - 1
        in_bounds = (columns >= pieces["first"][:, None]) & (
            columns < pieces["last"][:, None] + self.length
        )
        pieces["bytes"] = (
            sliding_window_view(texts.data, self.width)[origins] * in_bounds
        )
        return assign_shards(pieces["route"], self.sketch.n_shards), pieces

    def find_repeats(self, pieces: np.ndarray) -> np.ndarray:
        """Return the byte range of each piece's repeated windows. They all overlap, so it is contiguous."""
        content = np.ndarray(
            len(pieces), f"V{pieces.itemsize - 4}", pieces, strides=pieces.strides
        )
        _, first_indices, inverse = np.unique(
            content, return_index=True, return_inverse=True
        )
        distinct = pieces[first_indices]
        distinct["n_copies"] = np.minimum(np.bincount(inverse, pieces["n_copies"]), 2)
        key_starts = np.flatnonzero(run_start_mask(distinct["route"]))
        groups = np.split(
            distinct,
            key_starts[run_start_mask(key_starts // _PIECES_PER_COLLECTION)][1:],
        )
        indexes = build_indexes(
            [_encode_symbols(group) for group in groups], self.folder
        )
        return np.concatenate(
            [self._extents(group, *index[1:]) for index, group in zip(indexes, groups)]
        )[inverse]

    def cut_out(
        self,
        rows: pa.Table,
        seed_classes: np.ndarray,
        counts: np.ndarray,
        extents: np.ndarray,
    ) -> pa.Table:
        texts, n_rows = self._texts(rows), rows.num_rows
        runs, piece_ids = self._candidates(texts, seed_classes, counts)
        is_repeated = extents["end"][piece_ids] > 0
        origins = runs["anchor"][is_repeated] - self.lead
        repeated_extents = extents[piece_ids[is_repeated]]
        starts, ends = arrays.merge_intervals(
            origins + repeated_extents["start"], origins + repeated_extents["end"]
        )
        row_indices = texts.text_at(starts)
        size = len(texts.data)
        keep_mask = arrays.interval_mask(
            texts.starts, texts.starts + texts.lengths, size
        ) & ~arrays.interval_mask(starts, ends, size)
        n_kept = texts.lengths - np.bincount(row_indices, ends - starts, n_rows).astype(
            np.int64
        )
        buffers = [
            None,
            pa.py_buffer(arrays.counts_to_offsets(n_kept)),
            pa.py_buffer(texts.data[keep_mask]),
        ]
        bounds = [starts - texts.starts[row_indices], ends - texts.starts[row_indices]]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": texts.lengths,
                "removed": arrays.build_list_array(
                    row_indices,
                    pa.StructArray.from_arrays(bounds, ["start", "end"]),
                    n_rows,
                ),
                "kept": pa.Array.from_buffers(pa.large_binary(), n_rows, buffers).cast(
                    pa.binary()
                ),
            }
        )

    def _texts(self, rows: pa.Table) -> TextBuffer:
        return TextBuffer(rows["text"], margin=self.width)

    def _runs(self, texts: TextBuffer) -> np.ndarray:
        """Group consecutive windows into runs by seed offset (`anchor`). A run's `lot` is its content hash."""
        seed_length = self.length // 2
        n_seeds = self.length - seed_length + 1
        has_window = texts.lengths >= self.length
        last_starts = (texts.starts + texts.lengths - self.length)[has_window]
        is_window_start = arrays.interval_mask(
            texts.starts[has_window], last_starts + 1, len(texts.data)
        )
        uint64_view = arrays.sliding_uint64_view(texts.data)
        runs = []
        for offset in range(0, len(texts.data) - self.length, _WINDOWS_PER_STEP):
            chunk = uint64_view[offset : offset + _WINDOWS_PER_STEP + self.length - 8]
            seed_hashes = arrays.window_hashes(
                arrays.splitmix64(chunk), seed_length, span=8
            )
            # Pack the position into the low bits so that ties resolve to the leftmost seed.
            minima = _sliding_minima(
                seed_hashes << 16 | np.arange(len(seed_hashes), dtype=np.uint64),
                n_seeds,
            )
            anchors = np.where(
                is_window_start[offset : offset + len(minima)],
                minima.astype(np.uint16),
                _NO_ANCHOR,
            )
            bounds = np.append(np.flatnonzero(run_start_mask(anchors)), len(anchors))
            valid_runs = np.flatnonzero(anchors[bounds[:-1]] != _NO_ANCHOR)
            starts = bounds[valid_runs]
            ends = bounds[valid_runs + 1]
            anchors = anchors[bounds[valid_runs]].astype(np.int64)
            content_hashes = (
                arrays.splitmix64(
                    seed_hashes[starts] + 3 * seed_hashes[ends + n_seeds - 2]
                )
                >> 32
            )
            columns = [
                offset + starts,
                ends - starts,
                offset + anchors,
                arrays.splitmix64(seed_hashes[anchors]),
                content_hashes,
            ]
            runs.append(np.rec.fromarrays(columns, dtype=_RUN_DTYPE))
        return np.concatenate(runs)

    def _suspects(
        self, texts: TextBuffer, seed_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs with shared seeds, and a single-window run for each window with a hot seed."""
        runs = self._runs(texts)
        seed_classes = seed_classes[np.unique(runs["route"], return_inverse=True)[1]]
        hot_runs = runs[seed_classes == _CROWDED]
        hot_windows = np.ones(hot_runs["n_windows"].sum(), _RUN_DTYPE)
        if len(hot_windows):
            hot_windows["start"] = hot_windows["anchor"] = arrays.concat_ranges(
                hot_runs["start"], hot_runs["n_windows"]
            )
            hashes = arrays.window_hashes(
                arrays.splitmix64(arrays.sliding_uint64_view(texts.data)),
                self.length,
                span=8,
            )
            hot_windows["route"] = hashes[hot_windows["start"]]
        return runs[seed_classes == _SHARED], hot_windows

    def _candidates(
        self, texts: TextBuffer, seed_classes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the duplicate candidate runs, sorted by partition key (`route`), and their distinct piece IDs."""
        shared_runs, hot_windows = self._suspects(texts, seed_classes)
        runs = np.concatenate(
            (
                shared_runs,
                hot_windows[self.sketch.look_up(hot_windows["route"], counts) > 1],
            )
        )
        runs = runs[np.argsort(runs["route"], kind="stable")]
        ends = runs["start"] + runs["n_windows"] + self.length - 1
        id_by_content: dict[bytes, int] = {}
        piece_ids = (
            id_by_content.setdefault(texts.raw[start:end], len(id_by_content))
            for start, end in zip(runs["start"], ends)
        )
        return runs, np.fromiter(piece_ids, np.int64, len(runs))

    def _extents(
        self, pieces: np.ndarray, lcp: np.ndarray, suffix_array: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's repeated byte range from the suffix and LCP arrays.

        A window consists of full symbols plus a few unaligned bytes at each end. Windows with the same
        full symbols are adjacent in the suffix array, so only their unaligned bytes need to be compared.
        """
        symbols = np.ascontiguousarray(pieces["bytes"]).view("<u8")
        first, last, n_copies = (
            pieces[name].astype(np.int64) for name in ("first", "last", "n_copies")
        )
        offsets = np.arange(0, self.width + 1, 8)[:, None]
        ranks = np.flatnonzero(
            ((first <= offsets) & (offsets - 7 <= last)).ravel()[suffix_array]
        )
        all_columns, all_pieces = np.divmod(suffix_array[ranks], len(pieces))
        lcp_with_previous = np.minimum.reduceat(
            lcp[: ranks[-1] + 1], np.append(0, ranks[:-1] + 1)
        )
        is_repeated = np.zeros((len(pieces), self.lead + 1), bool)
        for n_leading_bytes in range(8):
            n_full_symbols, n_trailing_bytes = divmod(self.length - n_leading_bytes, 8)
            starts = 8 * all_columns - n_leading_bytes
            is_valid = (first[all_pieces] <= starts) & (starts <= last[all_pieces])
            piece = all_pieces[is_valid]
            column = all_columns[is_valid]
            starts = starts[is_valid]
            keys = (
                symbols[piece, column - 1] >> 64 - 8 * n_leading_bytes,
                arrays.low_bytes(
                    symbols[piece, column + n_full_symbols], n_trailing_bytes
                ),
                np.cumsum(lcp_with_previous < n_full_symbols)[is_valid],
            )
            n_occurrences = n_copies[piece]
            is_run_start = run_start_mask(keys[-1])
            candidates = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
            candidates = candidates[np.lexsort([key[candidates] for key in keys])]
            window_ids = (
                np.cumsum(run_start_mask(*[key[candidates] for key in keys])) - 1
            )
            n_occurrences[candidates] = np.bincount(
                window_ids, n_occurrences[candidates]
            )[window_ids]
            is_repeated[piece, starts] = n_occurrences > 1
        ends = (
            self.lead - is_repeated[:, ::-1].argmax(axis=1) + self.length
        ) * is_repeated.any(axis=1)
        return np.rec.fromarrays(
            [is_repeated.argmax(axis=1), ends], dtype=_EXTENT_DTYPE
        )


def _aggregate_seeds(
    hashes: np.ndarray, n_pieces: np.ndarray, content_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one aggregated record per distinct seed, sorted by hash, and the record index of each input."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    min_content_hashes = np.full(len(distinct), 0xFFFFFFFF, np.uint32)
    np.minimum.at(min_content_hashes, inverse, np.ascontiguousarray(content_hashes))
    totals = np.minimum(np.bincount(inverse, n_pieces), 0xFFFFFFFF)
    return (
        np.rec.fromarrays([distinct, totals, min_content_hashes], dtype=_SEED_DTYPE),
        inverse,
    )


def _sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _encode_symbols(pieces: np.ndarray) -> np.ndarray:
    """Dictionary-encode the pieces' 8-byte symbols as IDs starting at 1, in lexicographic order."""
    symbols = np.ascontiguousarray(pieces["bytes"]).view(">u8").astype(np.uint64)
    return (
        np.unique(symbols, return_inverse=True)[1].reshape(symbols.shape) + 1
    ).astype(np.int32)
