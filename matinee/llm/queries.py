"""Named queries that run the text operators on a directory of archived tables. Each takes (spark, data_dir).

Queries return compact audit rows with digests instead of full texts. Where a result can be expressed
in SQL, a constant next to the query holds the DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, sha2, size

from matinee.llm import personal_data, secret_scan
from matinee.llm.decontamination import find_contamination
from matinee.llm.frames import word_count
from matinee.llm.markov import RandomnessModel
from matinee.llm.mixing import mix_sources
from matinee.llm.near_duplicates import find_near_duplicate_groups
from matinee.llm.perplexity_filter import classify_by_perplexity
from matinee.llm.quality_rules import classify_by_rules
from matinee.llm.repeated_bytes import remove_repeated_bytes
from matinee.llm.repeated_passages import remove_repeated_passages
from matinee.llm.spans import count_spans, format_spans
from matinee.llm.tables import read_benchmark, read_documents, read_trusted_ids
from matinee.llm.tagger import SpanTagger
from matinee.llm.token_counts import build_context_limit_table, compute_length_histogram
from matinee.sources.scratch import materialize


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans in each document, using regex patterns and a tagger trained on the corpus."""
    docs = read_documents(spark, data_dir)
    spans_df = personal_data.find_personal_data(
        docs, SpanTagger.train(personal_data.build_training_excerpts(docs))
    )
    return _build_span_report(
        spans_df, "personal_data", personal_data.PATTERNS, lambda span: ~span.is_learned
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals, rule votes and whether it is kept."""
    classified_df, _ = classify_by_rules(read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability", "votes"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items matched."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM split WHERE doc_id IS NULL AND len(words) > 0
),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM split)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM doc_windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


PASSAGE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
    FROM split
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place
    FROM (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle=4, threshold=0.85
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS run
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
          FROM shingles a JOIN shingles b USING (run) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each context limit, report the documents that fit and the tokens retained after truncation."""
    return build_context_limit_table(
        compute_length_histogram(read_documents(spark, data_dir))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans in each document, detected by known patterns or by randomness score."""
    docs = read_documents(spark, data_dir)
    spans_df = secret_scan.find_secrets(
        docs, RandomnessModel.train(secret_scan.build_training_strings(docs))
    )
    return _build_span_report(
        spans_df,
        "secrets",
        secret_scan.PATTERNS,
        lambda span: span.kind != secret_scan.RANDOM_KIND,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with smoothed source weights to fill a token budget equal to the corpus size."""
    token_counts_df = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(materialize(token_counts_df), n_tokens=col("n_tokens"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    return classify_by_perplexity(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    ).drop("key")


def _build_span_report(
    spans_df: DataFrame,
    column: str,
    kinds: Iterable[str],
    is_pattern_match: Callable[[Column], Column],
) -> DataFrame:
    """Return per-kind counts and a digest of the pattern-matched spans, plus the list of all spans."""
    matches = F.filter(column, is_pattern_match)
    return spans_df.select(
        "doc_id",
        *[count_spans(matches, kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col(column)).alias("spans"),
    )
