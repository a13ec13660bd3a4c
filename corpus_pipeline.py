"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the archived tables, and
processes the full output of the previous stage. Results are written to Parquet between stages, so
losing an executor only requires recomputing part of one stage.

Every stage except the last preserves the columns of `docs`, including any extra ones. See each
operator's docstring for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from matinee.jobs.running import running
from matinee.llm.decontamination import drop_contaminated
from matinee.llm.markov import RandomnessModel
from matinee.llm.mixing import mix_sources
from matinee.llm.near_duplicates import drop_near_duplicates
from matinee.llm.perplexity_filter import drop_high_perplexity
from matinee.llm.secret_scan import build_training_strings, redact_secrets
from matinee.llm.tables import read_benchmark, read_documents, read_trusted_ids
from matinee.session import create_session
from matinee.sources.scratch import materialize, release
from matinee.sources.storage import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and per-language perplexity outliers, scored against the trusted documents."""
    return drop_high_perplexity(docs, read_trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text without dropping any documents."""
    return redact_secrets(docs, RandomnessModel.train(build_training_strings(docs)))


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count using smoothed source weights, returning one row per sample."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", draw_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the materialized result."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index > 0:
            release(previous_docs)
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> list[dict]:
    """Like `run`, but write each stage's output under `output_dir` and return its location and size.

    Each completed stage commits this manifest to the `finished` directory. After a failure, the
    same call resumes from the first stage without one. Every attempt writes to its own directory
    and nothing is overwritten or deleted, so new input requires a new `output_dir`.
    """
    manifest_dir = Folder(spark, f"{output_dir}/finished")
    manifests = []
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not manifest_dir.has(name):
            attempt_dir = f"{name}-{uuid.uuid4().hex[:8]}"
            observation = Observation()
            metrics = [
                count("*").alias("n_rows"),
                expr("coalesce(sum(octet_length(text)), 0) AS text_bytes"),
            ]
            with running(spark, name):
                stage(spark, docs, sf_dir).observe(observation, *metrics).write.parquet(
                    f"{output_dir}/{attempt_dir}"
                )
            manifest_dir.publish(
                name,
                json.dumps({"stage": name, "folder": attempt_dir, **observation.get}),
            )
        manifests.append(json.loads(manifest_dir.read_text(name)))
        docs = spark.read.parquet(f"{output_dir}/{manifests[-1]['folder']}")
    return manifests


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training mix from the command line and print each stage's manifest as a JSON line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix. Resumes after a stop."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    for manifest in build(create_session("corpus-pipeline"), args.data, args.output):
        print(json.dumps(manifest))


if __name__ == "__main__":
    main()
