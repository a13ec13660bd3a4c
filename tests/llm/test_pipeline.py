"""Tests for the corpus pipeline and the named text queries."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import assert_true, col, count, length

import corpus_pipeline
from matinee.llm import queries
from matinee.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_reference_sql, get_executed_plan

QUESTION = "which of the following rivers flows through more countries than any other"
# The low-quality text and the password are synthetic test data.
INJECTED_DOCS = {
    200: "!! ".join(generate_text(200, 150).split()).upper(),
    201: generate_text(100, 150),
    202: replace_random_words(generate_text(101, 150), 0, 1),
    203: f"{generate_text(203, 150)} {QUESTION}?",
    204: f"{generate_text(204, 150)} password=made-up-123",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (n, generate_text(n, 150), "en", "web" if n % 10 else "books")
        for n in range(100, 200)
    ]
    tables = {
        "documents": make_documents_df(
            clean_rows + list(INJECTED_DOCS.items())
        ).withColumn("n_chars", length("text").cast("long")),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION.title())], "item_id long, text string"
        ),
        "labels": spark.createDataFrame(
            [(n, 1, 0) for n in range(100, 160)], "doc_id long, quality int, toxic int"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_its_target_documents(spark, corpus):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        input_rows, output_rows = to_multiset(input_df), to_multiset(docs_df)
        changes.append(
            [
                sorted(row[0] for row in rows)
                for rows in (input_rows - output_rows, output_rows - input_rows)
            ]
        )
    assert changes == [[[200], []], [[201, 202], []], [[203], []], [[204], [204]]]
    assert (
        docs_df.where("doc_id = 204 AND n_chars = length(text)")
        .first()
        .text.endswith(" [ASSIGN]")
    )
    sample_counts = dict(
        corpus_pipeline.draw_training_mix(spark, docs_df, corpus)
        .groupBy("source")
        .count()
        .collect()
    )
    assert sample_counts["books"] > 30 and abs(sum(sample_counts.values()) - 101) <= 2


def test_failed_build_resumes_from_incomplete_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.where(assert_true(col("doc_id") != 150).isNull())

    clean_stage = corpus_pipeline.keep_uncontaminated
    mix_stage = corpus_pipeline.draw_training_mix
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", clean_stage), ("mix", failing_stage)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.build(spark, corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", failing_stage), ("mix", mix_stage)]
    )
    clean_summary, mix_summary = corpus_pipeline.build(spark, corpus, str(tmp_path))
    clean_df = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id != 203")
    assert (clean_summary["n_rows"], clean_summary["text_bytes"]) == (
        104,
        sum(len(row.text.encode()) for row in clean_df.collect()),
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/{mix_summary['folder']}")
    ) == to_multiset(mix_stage(spark, clean_df, corpus))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_every_stage_handles_edge_case_and_empty_input(spark, corpus, rows):
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, make_documents_df(rows), corpus).select(
            "doc_id", "text"
        )
        # A long run of the letter "a" matches the hex secret pattern and is redacted.
        assert set(to_multiset(result_df)) <= {row[:2] for row in rows} | {(9, "[HEX]")}


def test_end_to_end_run_keeps_clean_documents_and_drops_low_quality_ones(
    spark, samples
):
    sampled_df = (
        corpus_pipeline.run(spark, f"{samples}/sf0.01")
        .select("doc_id", "text")
        .distinct()
    )
    labels_df = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")
    retention_rates = dict(
        labels_df.join(sampled_df, "doc_id", "left")
        .groupBy("quality")
        .agg(count("text") / count("*"))
        .collect()
    )
    assert retention_rates[1] > 0.8 and retention_rates[0] < 0.05
    assert sampled_df.count() == sampled_df.select("text").distinct().count()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.passage_dedup,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, samples, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{samples}/sf0.01/{table}.parquet'"
        )
    result_df = query(spark, f"{samples}/sf0.01")
    expected = connection.execute(get_reference_sql(query))
    assert result_df.columns == [name for name, *_ in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_spans, queries.suffix_dedup, queries.perplexity_verdicts],
)
def test_query_returns_one_row_per_document(spark, samples, query):
    docs_df = spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    assert to_multiset(
        query(spark, f"{samples}/sf0.001").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


@pytest.mark.parametrize(
    "query", [queries.quality_votes, queries.secret_spans, queries.source_mix]
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, samples, query):
    plan = get_executed_plan(query(spark, f"{samples}/sf0.001"))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if keyword in plan
    ]


def test_context_limit_table_accounts_for_every_document(spark, samples):
    rows = (
        queries.context_limits(spark, f"{samples}/sf0.001")
        .orderBy("context_limit")
        .collect()
    )
    assert (
        sum(row.n_docs for row in rows)
        == spark.read.parquet(f"{samples}/sf0.001/documents.parquet").count()
    )
    assert (rows[0].n_tokens_kept, rows[-1].n_tokens_lost) == (0, 0)
