"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every token and n-gram in the training text is counted under a 64-bit hash, without pruning. The
count table is sharded by that hash and can be any size. Each block of texts requests its n-gram
counts from the shards and interpolates them. Below unigrams the model backs off to token shapes,
the only information it has about an out-of-vocabulary (OOV) token.

A model underestimates the perplexity of its training data. Texts are therefore hashed into two folds
with separate counts, and each text is scored with the counts of the other fold.

Hashes take several times the space of their text and do not compress. Each step therefore runs in
multiple passes, and one pass's shuffle files are removed before the next begins. The counts are
partitioned by shard and read directly from storage, so later passes do not reshuffle them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from matinee.llm.arrays import (
    concat_records,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    sort_hashes,
)
from matinee.llm.blocks import (
    MESSAGE_SCHEMA,
    BlockPartitions,
    iter_byte_planes,
    from_messages,
    from_planes,
    assign_shards,
    text_bytes,
    to_messages,
)
from matinee.llm.frames import text_or_empty
from matinee.llm.vocabulary import END, SHAPES, START, STUTTER, encode, get_token_kinds
from matinee.sources.scratch import materialize, partition_folders, release, size_of
from matinee.sources.storage import resolve_task_filesystem

# Assumed number of equally likely OOV tokens per shape. STUTTER represents the same number of tokens.
TOKENS_PER_SHAPE = 1_000_000

# Fallback discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]
_FOLDS = (0, 1)
_SLICE_BYTES = 2 << 20
_LEAST_PASS_BYTES = 32 << 20
_MOST_PASSES = 8
_ENTRIES_PER_MESSAGE = 1 << 14
# Maximum length, and maximum fraction of its text, for a run of OOV tokens to count as an insertion.
_LONGEST_INSERTION = 16
_INSERTION_SHARE = 0.1

# An n-gram's count and, as a context, the total count of its successors and how many occur 1, 2 and 3+ times.
# Floats avoid overflow. They are summed in double precision, so the order of summation does not matter.
_COUNTS = ("n", "total", "n_1", "n_2", "n_3")
_ENTRY = np.dtype(
    [("key", "<u8"), ("length", "u1"), *[(name, "<f4") for name in _COUNTS]]
)
_ANSWER = np.dtype([(name, "<f4") for name in _COUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts for both folds, reusable for scoring multiple corpora."""

    folds: tuple[_FoldModel, ...]

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3) -> LanguageModel:
        """Count the n-grams of every `text`, including duplicates. With no data, all tokens are treated alike."""
        return cls(tuple(_FoldModel.train(docs, fold, order) for fold in _FOLDS))

    def score(
        self, docs: DataFrame, *keep: Column | str, lenient: bool = False
    ) -> DataFrame:
        """Return a materialized DataFrame with the `keep` columns, n_tokens and perplexity of every row.

        The end-of-text token is also predicted. A text without tokens has a null perplexity.
        `lenient` adds `lenient_perplexity`, in which one short run of OOV tokens, such as an
        address or a key, counts as a single token.
        """
        n_bytes = text_bytes(docs) // len(_FOLDS)
        return _merge_parts(
            [part for model in self.folds for part in model.score(docs, keep, n_bytes)],
            lenient,
        )


def train_and_score(
    trusted: DataFrame,
    docs: DataFrame,
    *keep: Column | str,
    order: int = 3,
    lenient: bool = False,
) -> DataFrame:
    """Equivalent to `LanguageModel.train(trusted, order).score(docs, *keep)`, but stores one fold's counts at a time."""
    n_bytes = text_bytes(docs) // len(_FOLDS)
    parts = []
    for fold in _FOLDS:
        model = _FoldModel.train(trusted, fold, order)
        parts += model.score(docs, keep, n_bytes)
        release(*model.tables)
    return _merge_parts(parts, lenient)


@dataclass(frozen=True)
class _FoldModel:
    """One fold's counts, materialized as shard messages, and the smoothing parameters estimated from them."""

    fold: int
    order: int
    n_shards: int
    tables: list[DataFrame]
    discounts: np.ndarray
    chance_by_kind: np.ndarray
    empty_context: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, fold: int, order: int) -> _FoldModel:
        if order < 2:
            raise ValueError(f"order must be at least 2, not {order}")
        texts = materialize(docs.filter(_assign_fold() == fold).select("text"))
        n_bytes = size_of(texts).n_bytes
        n_shards = BlockPartitions(texts, n_bytes).count
        n_passes = min(_pass_count(n_bytes), n_shards)
        partial_counts = [
            materialize(_count(texts, order, n_shards, pass_idx, n_passes))
            for pass_idx in range(n_passes)
        ]
        release(texts)
        combined_df = reduce(DataFrame.union, partial_counts)
        pass_dfs = (
            combined_df.filter(col("shard") % n_passes == pass_idx)
            for pass_idx in range(n_passes)
        )
        tables = [
            materialize(_merge_messages(df), partition_by="shard") for df in pass_dfs
        ]
        release(*partial_counts)
        count_of_counts, empty_context = _compute_count_statistics(
            reduce(DataFrame.union, tables), order
        )
        discounts = np.array(
            [
                _estimate_discounts(counts[1:5].tolist())
                for counts in count_of_counts.sum(axis=2)
            ]
        )
        return cls(
            fold,
            order,
            n_shards,
            tables,
            discounts,
            _compute_base_probabilities(count_of_counts[1, 1:].sum(axis=0)),
            empty_context,
        )

    def score(
        self, docs: DataFrame, keep: tuple[Column | str, ...], n_bytes: int
    ) -> list[DataFrame]:
        """Score the other fold's texts, about `n_bytes` in total, and return one DataFrame per pass."""
        n_passes = _pass_count(n_bytes)
        bucket = pmod(_text_hash(), lit(len(_FOLDS) * n_passes))
        pass_dfs = (
            docs.filter(bucket == len(_FOLDS) * pass_idx + 1 - self.fold)
            for pass_idx in range(n_passes)
        )
        input_dfs = (
            df.select(*keep, col("text").alias("scored_text")) for df in pass_dfs
        )
        return [materialize(self._scored(df, n_bytes // n_passes)) for df in input_dfs]

    def _scored(self, df: DataFrame, n_bytes: int) -> DataFrame:
        order = self.order
        n_shards = self.n_shards
        discounts = self.discounts
        base_probs = self.chance_by_kind
        empty_context = self.empty_context
        shard_uris = {
            int(shard): uri
            for table in self.tables
            for shard, uri in partition_folders(table).items()
        }

        def build_requests(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ngrams, _ = _extract_ngrams(block["scored_text"], order)
            keys = np.sort(np.concatenate(_suffix_keys(ngrams)))
            distinct_keys = keys[run_start_mask(keys)]
            return assign_shards(distinct_keys, n_shards), distinct_keys

        def fetch_counts(query_keys: np.ndarray) -> np.ndarray:
            return _lookup_counts(
                query_keys,
                _read_stored_runs(
                    shard_uris.get(int(assign_shards(query_keys[:1], n_shards)[0]))
                ),
            )

        def score_block(block: pa.Table, responses: np.ndarray) -> pa.Table:
            ngrams, n_ngrams = _extract_ngrams(block["scored_text"], order)
            response_idx = _dense_ranks(np.concatenate(_suffix_keys(ngrams)))
            kinds = get_token_kinds(ngrams[:, -1])
            probs, contexts = base_probs[kinds], empty_context
            for length, suffix_idx in enumerate(response_idx.reshape(order, -1), 1):
                # The first row only marks the start of a text. Every other row's context is the preceding shorter n-gram.
                ngram_stats, discount, tail_probs = (
                    responses.take(suffix_idx),
                    discounts[length],
                    probs[1:],
                )
                n = ngram_stats["n"][1:]
                discounted_counts = n - discount[np.minimum(n, 3).astype(np.intp)]
                backoff_mass = sum(
                    discount[count] * contexts[f"n_{count}"] for count in (1, 2, 3)
                )
                np.divide(
                    discounted_counts + backoff_mass * tail_probs,
                    contexts["total"],
                    out=tail_probs,
                    where=contexts["total"] > 0,
                )
                contexts = ngram_stats[:-1]
            probs[ngrams[:, -1] == STUTTER] /= TOKENS_PER_SHAPE
            text_starts = counts_to_offsets(n_ngrams)[:-1]
            probs[text_starts] = 1
            is_oov = (responses["n"][response_idx[: len(ngrams)]] == 0) & (
                kinds >= SHAPES.start
            )
            scored = block.append_column("n_tokens", [n_ngrams - 2]).drop_columns(
                "scored_text"
            )
            for name, values in _compute_perplexities(
                -np.log(probs), is_oov, n_ngrams
            ).items():
                scored = scored.append_column(
                    name, pa.array(values, mask=n_ngrams == 2)
                )
            return scored

        blocks = BlockPartitions(df, n_bytes)
        responses = blocks.ask(build_requests, np.uint64, fetch_counts, _ANSWER)
        schema = (
            df.drop("scored_text").schema.toDDL()
            + ", n_tokens long, perplexity double, lenient_perplexity double"
        )
        return blocks.map(score_block, schema.lstrip(", "), knowing=(responses,))


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _assign_fold() -> Column:
    return pmod(_text_hash(), lit(len(_FOLDS)))


def _pass_count(n_bytes: int) -> int:
    """Return the number of passes. Each one rescans the input, so the count is capped and passes grow instead."""
    return min(n_bytes // _LEAST_PASS_BYTES + 1, _MOST_PASSES)


def _merge_parts(parts: list[DataFrame], lenient: bool) -> DataFrame:
    scores = reduce(DataFrame.union, parts)
    merged_df = materialize(scores if lenient else scores.drop("lenient_perplexity"))
    release(*parts)
    return merged_df


def _compute_perplexities(
    surprisals: np.ndarray, is_oov: np.ndarray, n_ngrams: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's perplexity, and its minimum with at most one insertion truncated to its first token."""
    text_starts = counts_to_offsets(n_ngrams)[:-1]
    totals = np.add.reduceat(surprisals, text_starts)
    perplexity = np.exp(totals / (n_ngrams - 1))
    oov_tail_idx = np.flatnonzero(is_oov & np.roll(is_oov, 1))
    run_starts = np.flatnonzero(np.diff(oov_tail_idx, prepend=-2) > 1)
    n_dropped = np.diff(run_starts, append=len(oov_tail_idx))
    text_idx = np.searchsorted(text_starts, oov_tail_idx[run_starts], "right") - 1
    is_insertion = n_dropped + 1 <= np.minimum(
        _LONGEST_INSERTION, _INSERTION_SHARE * (n_ngrams[text_idx] - 2)
    )
    truncated_perplexity = np.exp(
        (totals[text_idx] - np.add.reduceat(surprisals[oov_tail_idx], run_starts))
        / (n_ngrams[text_idx] - 1 - n_dropped)
    )
    lenient_perplexity = perplexity.copy()
    np.minimum.at(
        lenient_perplexity, text_idx[is_insertion], truncated_perplexity[is_insertion]
    )
    return {"perplexity": perplexity, "lenient_perplexity": lenient_perplexity}


def _extract_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded n-grams ending at START, at each token and at END, and the number of n-grams per text."""
    token_ids, n_tokens = encode(texts)
    offsets = counts_to_offsets(n_tokens + order + 1)
    padded = np.full(offsets[-1], START, np.uint64)
    padded[concat_ranges(offsets[:-1] + order, n_tokens)] = token_ids
    padded[offsets[1:] - 1] = END
    starts = concat_ranges(offsets[:-1], n_tokens + 2)
    return np.stack([padded[shift:][starts] for shift in range(order)]).T, n_tokens + 2


def _suffix_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hash keys of each n-gram's suffixes, shortest first. A unigram's key is its token ID."""
    return list(
        accumulate(ngrams.T[::-1], lambda keys, tokens: splitmix64(keys) + tokens)
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the start of each group of equal keys in sorted order."""
    sort_idx, sorted_keys = sort_hashes(keys)
    return sort_idx, np.flatnonzero(run_start_mask(sorted_keys))


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key in ascending order."""
    sort_idx, sorted_keys = sort_hashes(keys)
    ranks = np.empty(len(keys), np.intp)
    ranks[sort_idx] = np.cumsum(run_start_mask(sorted_keys)) - 1
    return ranks


def _sum_by_key(entries: np.ndarray) -> np.ndarray:
    """Sum the counts by key and return one entry per key, in ascending key order."""
    sort_idx, group_starts = _sort_and_group(entries["key"].copy())
    sums = entries.take(sort_idx[group_starts])
    sizes = np.diff(group_starts, append=len(entries))
    # Most keys occur only once and need no aggregation.
    repeated = np.flatnonzero(sizes > 1)
    terms = entries.take(
        sort_idx[concat_ranges(group_starts[repeated], sizes[repeated])]
    )
    starts = counts_to_offsets(sizes[repeated])[:-1]
    for name in _COUNTS:
        sums[name][repeated] = np.add.reduceat(terms[name].astype(np.float64), starts)
    return sums


def _count(
    texts: DataFrame, order: int, n_shards: int, pass_idx: int, n_passes: int
) -> DataFrame:
    """Return one pass's partial n-gram counts as messages addressed to their shards.

    N-grams are partitioned by their last two tokens (Brants et al., 2007), so counts for bigrams and
    above are complete within one partition. Only unigram counts and context totals need further aggregation.
    """
    record_dtype = np.dtype([("tokens", "<u8", (order,)), ("n", "<i8")])

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            for batch_slice in iter_batch_slices(column, _SLICE_BYTES):
                ngrams, _ = _extract_ngrams(column[batch_slice], order)
                keys = _suffix_keys(ngrams)
                shards = assign_shards(keys[1], n_shards)
                selected_idx = np.flatnonzero(
                    (shards % n_passes == pass_idx) & (keys[0] != START)
                )
                sort_idx, group_starts = _sort_and_group(keys[-1][selected_idx])
                distinct_idx = selected_idx[sort_idx[group_starts]]
                records = np.empty(len(group_starts), record_dtype)
                records["tokens"], records["n"] = ngrams[distinct_idx], np.diff(
                    group_starts, append=len(selected_idx)
                )
                by_shard = np.lexsort((keys[0][distinct_idx], shards[distinct_idx]))
                yield from to_messages(
                    shards[distinct_idx[by_shard]], records.take(by_shard)
                ).to_batches()

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        records = from_messages(messages, record_dtype)
        ngrams = records["tokens"]
        n = records["n"]
        parts = []
        for length in range(order, 0, -1):
            keys = _suffix_keys(ngrams)[-1]
            sort_idx, group_starts = _sort_and_group(keys)
            ngrams = ngrams[sort_idx[group_starts]]
            n = np.add.reduceat(n[sort_idx], group_starts)
            parts.append(_build_entries(keys[sort_idx[group_starts]], length, n=n))
            if length > 1:
                parts.append(
                    _build_context_entries(
                        _suffix_keys(ngrams[:, :-1])[-1], length - 1, n
                    )
                )
            # Lower-order n-grams use continuation counts: the number of distinct preceding tokens.
            ngrams, n = ngrams[:, 1:], np.ones_like(n)
        entries = _sum_by_key(concat_records(parts))
        return to_messages(assign_shards(entries["key"], n_shards), entries)

    messages_df = texts.mapInArrow(emit_ngrams, MESSAGE_SCHEMA)
    return messages_df.groupBy("shard").applyInArrow(
        lambda messages: aggregate_counts(messages), MESSAGE_SCHEMA
    )


def _build_entries(keys: np.ndarray, length: int, **counts: np.ndarray) -> np.ndarray:
    entries = np.zeros(len(keys), _ENTRY)
    for name, values in {"key": keys, "length": length, **counts}.items():
        entries[name] = values
    return entries


def _build_context_entries(keys: np.ndarray, length: int, n: np.ndarray) -> np.ndarray:
    """Build the partial context statistics contributed by successors with counts `n`."""
    return _build_entries(keys, length, total=n, n_1=n == 1, n_2=n == 2, n_3=n >= 3)


def _merge_messages(partial_counts: DataFrame) -> DataFrame:
    """Merge each shard's partial counts into messages with one entry per key."""

    def merge(messages: pa.Table) -> pa.Table:
        entries = _sum_by_key(from_messages(messages, _ENTRY))
        shard = messages["shard"][0].as_py()
        runs = np.array_split(entries, len(entries) // _ENTRIES_PER_MESSAGE + 1)
        return pa.concat_tables(
            to_messages(np.full(len(run), shard), run) for run in runs
        )

    return partial_counts.groupBy("shard").applyInArrow(
        lambda messages: merge(messages), MESSAGE_SCHEMA
    )


def _read_stored_runs(folder: str | None) -> Iterator[np.ndarray]:
    """Yield the byte planes of each sorted run in a shard's folder (None for an empty shard). Called in a task."""
    if folder is not None:
        filesystem, path = resolve_task_filesystem(folder)
        for file in filesystem.get_file_info(FileSelector(path)):
            if file.base_name.startswith("part-"):
                with filesystem.open_input_file(file.path) as source:
                    messages = pq.ParquetFile(source).read(
                        ["records"], use_threads=False
                    )
                yield from iter_byte_planes(messages["records"], _ENTRY)


def _lookup_counts(query_keys: np.ndarray, runs: Iterable[np.ndarray]) -> np.ndarray:
    """Look up the counts of `query_keys` in sorted runs of entries, returning zeros for missing keys.

    Each pass reads every run but needs few of the entries, so only matching entries are decoded.
    """
    sort_idx, sorted_keys = sort_hashes(query_keys)
    responses = np.zeros(len(query_keys), f"V{_ANSWER.itemsize}")
    for planes in runs:
        run_keys = from_planes(planes[: _ENTRY["key"].itemsize], _ENTRY["key"])
        key_range = slice(
            sorted_keys.searchsorted(run_keys[0]),
            sorted_keys.searchsorted(run_keys[-1], "right"),
        )
        positions = run_keys.searchsorted(sorted_keys[key_range])
        matched_idx = np.flatnonzero(run_keys[positions] == sorted_keys[key_range])
        counts = planes[-_ANSWER.itemsize :].take(positions[matched_idx], axis=1)
        responses[sort_idx[key_range][matched_idx]] = from_planes(
            counts, responses.dtype
        )
    return responses.view(_ANSWER)


def _compute_count_statistics(
    table: DataFrame, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram histogram by length, count (capped at 5) and unigram kind, and the empty-context statistics."""
    shape = (order + 1, 6, SHAPES.stop)

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(np.prod(shape), np.int64)
        total = 0
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            entries = from_messages(message, _ENTRY)
            is_unigram = entries["length"] == 1
            n = entries["n"].astype(np.int64)
            bin_idx = (
                entries["length"],
                np.minimum(n, 5),
                get_token_kinds(entries["key"]) * is_unigram,
            )
            histogram += np.bincount(
                np.ravel_multi_index(bin_idx, shape), minlength=len(histogram)
            )
            total += n[is_unigram].sum()
        yield pa.record_batch(
            {"cell": np.arange(len(histogram) + 1), "n": np.append(histogram, total)}
        )

    sums = np.zeros(np.prod(shape) + 1, np.int64)
    for cell, n in (
        table.mapInArrow(build_histogram, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        sums[cell] = n
    histogram = sums[:-1].reshape(shape)
    unigram_histogram = histogram[1].sum(axis=1)
    return histogram, np.array(
        [
            (
                0,
                sums[-1],
                unigram_histogram[1],
                unigram_histogram[2],
                unigram_histogram[3:].sum(),
            )
        ],
        _ANSWER,
    )


def _estimate_discounts(count_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen one to four times."""
    if not all(count_of_counts):
        return [0, *_DEFAULT_DISCOUNTS]
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        count
        - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return [0, *(discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS)]


def _compute_base_probabilities(n_seen: np.ndarray) -> np.ndarray:
    """Return the base token probability by kind: the kind's fraction of the vocabulary, split evenly among its tokens."""
    probs = (n_seen + 1) / (n_seen[END:] + 1).sum()
    probs[SHAPES.start :] /= n_seen[SHAPES.start :] + TOKENS_PER_SHAPE
    return probs
