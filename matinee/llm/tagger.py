"""A span tagging model, trained on a bounded sample of labelled texts and applied to texts of any length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all, xxhash64

from matinee.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from matinee.llm.lstm_crf import LstmCrf

Span = tuple[str, int, int]

# The input alphabet is ASCII, with one symbol for all digits and one for all non-ASCII characters.
_N_SYMBOLS = 129
_SYMBOL_TABLE = bytes(
    ord("0") if byte in b"0123456789" else min(byte, 128) for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PADDING = ord("\n")

_TRAINING_WINDOW = 80
_WINDOW, _OVERLAP = 256, 20
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class SpanTagger:
    """An LSTM-CRF span tagger in which tag n maps to `kinds[n - 1]`."""

    network: LstmCrf
    kinds: tuple[str, ...]

    @classmethod
    def train(
        cls, labelled: DataFrame, max_windows: int = 8000, **options
    ) -> SpanTagger:
        """Train on (text, spans) rows, collecting at most `max_windows` short windows to the driver.

        Spans are (kind, start, end). Null spans are treated as empty, and a tagger trained on no spans
        predicts none. `options` are passed to `LstmCrf.train`.
        """
        chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_TRAINING_WINDOW}}}"), 0)
        window_start = col("pos") * _TRAINING_WINDOW
        window_spans = F.filter(
            "spans",
            lambda span: (span.end > window_start)
            & (span.start < window_start + _TRAINING_WINDOW),
        )
        windows = labelled.select("spans", posexplode(chunks)).select(
            "col", window_start.alias("begin"), window_spans.alias("near")
        )
        sample = (
            windows.orderBy(xxhash64(*windows.columns)).limit(max_windows).collect()
        )
        kinds = tuple(sorted({span.kind for row in sample for span in row.near or []}))
        symbols = np.full((len(sample) or 1, _TRAINING_WINDOW), _PADDING, np.uint8)
        tags = np.zeros_like(symbols)
        for row_idx, (text, start, spans) in enumerate(sample):
            symbols[row_idx, : len(text)] = np.frombuffer(
                _encode_symbols(text.encode()), np.uint8
            )
            for span in spans or []:
                tags[row_idx, max(span.start - start, 0) : span.end - start] = (
                    kinds.index(span.kind) + 1
                )
        options = options if kinds else {"n_steps": 0}
        return cls(
            LstmCrf.train(symbols, tags, _N_SYMBOLS, len(kinds) + 1, **options), kinds
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans of each text, with offsets in code points.

        The network scores overlapping windows. Each character takes its scores from the window in
        which it has context on both sides. A single best path is then decoded over the whole text,
        so spans that cross a window boundary are not split.
        """
        encoded = [
            _encode_symbols(text)
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        # Pad between texts so that no window covers two of them.
        symbols = np.frombuffer(
            (bytes([_PADDING]) * _WINDOW).join([b"", *encoded, b""]), np.uint8
        )
        text_starts = counts_to_offsets(lengths + _WINDOW)[:-1] + _WINDOW
        stride = _WINDOW - 2 * _OVERLAP
        n_windows = -(-lengths // stride)
        window_starts = text_starts[
            counts_to_group_ids(n_windows)
        ] + stride * concat_ranges(0, n_windows)
        text_ends = (text_starts + lengths)[counts_to_group_ids(n_windows)]

        positions = [window_starts[:0]]
        scores = [np.empty((0, len(self.kinds) + 1), np.float32)]
        for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = sliding_window_view(symbols, _WINDOW)[
                window_starts[batch] - _OVERLAP
            ]
            batch_scores = self.network.scores(windows.T)[_OVERLAP:-_OVERLAP]
            in_text = (
                np.arange(stride) < (text_ends[batch] - window_starts[batch])[:, None]
            )
            window_idx, char_idx = np.nonzero(
                self.network.is_contested(batch_scores).T & in_text
            )
            positions.append(window_starts[batch][window_idx] + char_idx)
            scores.append(batch_scores[char_idx, :, window_idx])
        positions = np.concatenate(positions)
        return self._spans(
            positions,
            self.network.best_tags(positions, np.concatenate(scores)),
            text_starts,
        )

    def _spans(
        self, positions: np.ndarray, tags: np.ndarray, text_starts: np.ndarray
    ) -> list[list[Span]]:
        positions, tags = positions[tags > 0], tags[tags > 0]
        run_starts = np.flatnonzero(
            run_start_mask(tags, positions - np.arange(len(positions)))
        )
        text_indices = np.searchsorted(text_starts, positions[run_starts], "right") - 1
        starts = positions[run_starts] - text_starts[text_indices]
        ends = starts + np.diff(run_starts, append=len(positions))
        spans: list[list[Span]] = [[] for _ in text_starts]
        for text_idx, tag, start, end in zip(
            *[
                column.tolist()
                for column in (text_indices, tags[run_starts], starts, ends)
            ]
        ):
            spans[text_idx].append((self.kinds[tag - 1], start, end))
        return spans


def _encode_symbols(utf8: bytes) -> bytes:
    return utf8.translate(_SYMBOL_TABLE, _CONTINUATION_BYTES)
