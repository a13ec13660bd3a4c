"""Spark SQL expressions for text spans: arrays of (kind, start, end), with zero-based code point offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_CHUNK_CHARS = 1024


def find_matches(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for the leftmost non-overlapping matches of a pattern.

    The pattern must never produce an empty match. Spark does not report match offsets, so they are
    computed as a running sum of gap and match lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        ends = when(
            size(values) > 0, _prefix_scan(segment_lengths, lambda a, b: a + b)
        ).otherwise(array())
        return zip_with(
            ends,
            values,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def redact(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with a placeholder for its first span's kind, e.g. `[EMAIL]`."""

    def join_segments(sorted_spans: Column, max_ends: Column, chunks: Column) -> Column:
        def build_segment(span: Column, idx: Column) -> Column:
            prev_end = coalesce(get(max_ends, idx - 1), lit(0))
            gap = _substring_from_chunks(chunks, prev_end, span.start)
            return when(
                span.start >= prev_end,
                concat(gap, lit("["), upper(span.kind), lit("]")),
            )

        return concat_ws(
            "",
            transform(sorted_spans, build_segment),
            substr(text, array_max(max_ends) + 1),
        )

    def replace_spans(sorted_spans: Column) -> Column:
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        bindings = struct(
            _prefix_scan(sorted_spans.end, greatest).alias("reach"),
            chunks.alias("chunks"),
        )
        return let(
            bindings,
            lambda bound: join_segments(sorted_spans, bound.reach, bound.chunks),
        )

    spans_by_start = array_sort(spans, lambda a, b: a.start - b.start)
    return when(size(spans) > 0, let(spans_by_start, replace_spans)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of `kind:start:end`."""
    return concat_ws(
        ",",
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. Plain `substring` would scan from the start for every span."""
    first_chunk, last_chunk = (
        floor(position / _CHUNK_CHARS).cast("int") for position in (start, end)
    )
    covering_text = concat_ws(
        "", transform(sequence(first_chunk, last_chunk), lambda idx: get(chunks, idx))
    )
    return substring(covering_text, start % _CHUNK_CHARS + 1, end - start)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers.

    Recursive doubling takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(bound: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(bound))) - 1), bound, scan_step
        )

    return let(values.cast("array<int>"), scan)
