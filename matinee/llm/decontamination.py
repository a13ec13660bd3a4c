"""Benchmark decontamination: find documents that contain text from benchmark items.

Documents and items are both normalized to lowercase words delimited by single spaces. The items'
word n-grams are then matched as byte strings. The corpus is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from matinee.llm.arrays import (
    SPACE,
    TextBuffer,
    build_list_array,
    merge_intervals,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    iter_batch_slices,
)
from matinee.llm.frames import add_derived_columns, pack_rows
from matinee.llm.wu_manber import PatternSet
from matinee.operators.ordered import with_position
from matinee.sources.scratch import materialize, size_of

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_MATCHES_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>"
)
_SLICE_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add n_words, n_hit, hits, item_ids and contaminated by matching against `benchmark` (item_id, text).

    Matching ignores ASCII case. A word is a run of ASCII letters, digits and non-ASCII characters.
    Each item yields all of its n-grams of `window` words; a shorter item yields a single n-gram, and
    an item without words yields none. `hits` holds the maximal word ranges covered by matching
    n-grams, and `n_hit` counts those words. `item_ids` lists the matched items as distinct sorted
    strings. An item with a null ID still produces hits but is omitted from `item_ids`.

    Each broadcast index covers at most `max_index_bytes` of items, plus one item. A larger benchmark
    is split into chunks of that size, and the documents are scanned once per chunk, sequentially.
    """

    def add_match_columns(df: DataFrame) -> DataFrame:
        for chunk_idx, items in enumerate(_split_benchmark(benchmark, max_index_bytes)):
            if chunk_idx == 0:
                df = df.withColumn("found", _scan_for_matches(items, window))
            else:
                df = materialize(df).withColumn("new", _scan_for_matches(items, window))
                df = df.select(
                    "row",
                    "text",
                    _merge_matches(col("found"), col("new")).alias("found"),
                )
        hits = col("found.hits")
        return df.select(
            "row",
            "found.n_words",
            aggregate(
                hits, lit(0).cast("long"), lambda acc, hit: acc + hit.end - hit.start
            ).alias("n_hit"),
            hits,
            sort_array(array_distinct("found.item_ids")).alias("item_ids"),
            (size(hits) > 0).alias("contaminated"),
        )

    return add_derived_columns(docs, [col("text")], add_match_columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, returning only the original columns."""
    flagged_df = find_contamination(pack_rows(docs, col("text")), benchmark, **options)
    return flagged_df.filter(~col("contaminated")).select("row.*")


class _WordStream:
    """A batch of texts normalized into one byte string, with exactly one space on each side of every word."""

    def __init__(self, column: pa.Array):
        texts = TextBuffer(column, lower=True)
        normalized = np.frombuffer(texts.raw.translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = normalized != SPACE
        # Collapse each run of spaces, keeping the one just before the next word.
        precedes_word = in_word[1:] > in_word[:-1]
        padding = np.array([SPACE] + [0] * 8, np.uint8)
        self.data = np.concatenate(
            (normalized[:-1][precedes_word | in_word[:-1]], padding)
        )
        self.spaces = np.flatnonzero(self.data == SPACE)
        self.firsts = np.searchsorted(np.flatnonzero(precedes_word), texts.starts - 1)
        self.counts = np.diff(self.firsts, append=len(self.spaces) - 1)


class _ItemIndex:
    """Search patterns for the distinct n-grams of benchmark items, with an inverted index from pattern to items."""

    def __init__(self, items: pa.Table, window: int):
        stream = _WordStream(items["text"])
        ngram_sizes = np.minimum(stream.counts, window)
        n_ngrams = np.where(ngram_sizes > 0, stream.counts - ngram_sizes + 1, 0)
        item_idx = counts_to_group_ids(n_ngrams)
        first_words = concat_ranges(stream.firsts, n_ngrams)
        starts = stream.spaces[first_words]
        ends = stream.spaces[first_words + ngram_sizes[item_idx]] + 1
        raw = stream.data.tobytes()
        ngrams = pa.array(
            (raw[start:end] for start, end in zip(starts, ends)), pa.large_binary()
        )
        pattern_ids = ngrams.dictionary_encode().indices.to_numpy()
        _, first_idx, n_postings = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        self._patterns = PatternSet(
            stream.data, starts[first_idx], (ends - starts)[first_idx]
        )
        self._n_words = ngram_sizes[item_idx[first_idx]]
        self._holders = item_idx[np.argsort(pattern_ids)]
        self._holder_offsets = counts_to_offsets(n_postings)
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())

    def scan(self, column: pa.Array) -> pa.StructArray:
        """Return the word count, matched word ranges and matched item IDs for each text."""
        stream, n_texts = _WordStream(column), len(column)
        positions, pattern_ids = self._patterns.search(stream.data)
        starts = np.searchsorted(stream.spaces, positions)
        text_idx = np.searchsorted(stream.firsts, starts, "right") - 1
        ends = starts + self._n_words[pattern_ids]
        within_text = ends <= (stream.firsts + stream.counts)[text_idx]
        text_idx, starts, ends, pattern_ids = (
            values[within_text] for values in (text_idx, starts, ends, pattern_ids)
        )

        # Leave a one-position gap between texts so that hits in adjacent texts are not merged.
        text_offsets = stream.firsts + np.arange(n_texts)
        starts, ends = merge_intervals(starts + text_idx, ends + text_idx)
        hit_text_idx = np.searchsorted(text_offsets, starts, "right") - 1
        bounds = [
            starts - text_offsets[hit_text_idx],
            ends - text_offsets[hit_text_idx],
        ]
        hits = build_list_array(
            hit_text_idx, pa.StructArray.from_arrays(bounds, ["start", "end"]), n_texts
        )
        columns = [
            pa.array(stream.counts),
            hits,
            self._items_by_text(text_idx, pattern_ids, n_texts),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hits", "item_ids"])

    def _items_by_text(
        self, text_idx: np.ndarray, pattern_ids: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text_idx, pattern_ids = np.divmod(
            np.unique(text_idx << 32 | pattern_ids), 1 << 32
        )
        starts = self._holder_offsets[pattern_ids]
        n_postings = self._holder_offsets[pattern_ids + 1] - starts
        pairs = (
            np.repeat(text_idx, n_postings) << 32
            | self._holders[concat_ranges(starts, n_postings)]
        )
        text_idx, item_idx = np.divmod(np.unique(pairs), 1 << 32)
        item_ids = self._item_ids.take(item_idx)
        return build_list_array(
            text_idx[item_ids.is_valid().to_numpy(zero_copy_only=False)],
            item_ids.drop_null(),
            n_texts,
        )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = materialize(
        benchmark.select(col("item_id").cast("string"), "text").dropna(subset="text")
    )
    if size_of(items).n_bytes <= max_bytes:
        return [items]
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 32
    positioned_df = materialize(
        with_position(items, [], ["item_id", "text"], "position", item_bytes)
    )
    starts = range(1, size_of(items).n_bytes + 1, max_bytes)
    return [
        positioned_df.filter(col("position").between(start, start + max_bytes - 1))
        for start in starts
    ]


def _scan_for_matches(items: DataFrame, window: int) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(_ItemIndex(items.toArrow(), window))
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(broadcast_index.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    index.scan(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts, _SLICE_BYTES)
                ]
            )

    # Mark the UDF nondeterministic, or Spark evaluates it once for a filter and again for the projection.
    return arrow_udf(scan, _MATCHES_SCHEMA).asNondeterministic()("text")


def _merge_matches(old: Column, new: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last.end, hit.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(hit.start <= last.end, merged).otherwise(array_append(acc, hit))

    hits = sort_array(concat(old.hits, new.hits))
    return struct(
        old.n_words.alias("n_words"),
        aggregate(hits, F.slice(hits, 1, 0), merge_hit).alias("hits"),
        concat(old.item_ids, new.item_ids).alias("item_ids"),
    )
