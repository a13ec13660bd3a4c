"""Catalogue history: latest records, corrections and spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    explode_outer,
    inline,
    lag,
    lit,
    struct,
)

from matinee.functions.delimited import first_field
from matinee.functions.text import normalize_text
from matinee.operators.joins import lookup_join
from matinee.plans.movies import (
    FEATURE_COLUMNS,
    decode_movies,
    stack_feature_lists,
    extract_movie_features,
    drop_blank_lines,
)
from matinee.sources.scratch import materialize


def aggregate_line_dates(lines: DataFrame) -> DataFrame:
    """Map non-blank (line, file_date) rows to (line, first_date, last_date), with both dates set to `file_date`."""
    file_date = col("file_date")
    return drop_blank_lines(lines).select(
        "line", file_date.alias("first_date"), file_date.alias("last_date")
    )


def get_latest_movies(dated_lines: DataFrame) -> DataFrame:
    """Return the latest record for each movie id, breaking date ties by the lexicographically greatest line.

    The columns of `aggregate_line_dates` are preserved, so merging results is order-independent and idempotent.
    """
    latest_lines = dated_lines.groupBy(_parse_movie_id()).agg(
        F.max(struct("last_date", "line"))["line"].alias("line"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return decode_movies(latest_lines, keep=["first_date", "last_date", "line"])


def compute_feature_changes(lines: DataFrame) -> DataFrame:
    """Return the actors and types added or removed in each daily version of a movie."""

    def build_change(change_type: str, present_in: str, absent_from: str) -> Column:
        return struct(
            lit(change_type).alias("change_type"),
            array_except(present_in, absent_from).alias("diff"),
        )

    versions = (
        drop_blank_lines(lines)
        .groupBy(_parse_movie_id(), "file_date")
        .agg(F.max("line").alias("line"))
    )
    history_window = Window.partitionBy("id", "kind").orderBy("file_date")
    changes = array(
        build_change("added", "features", "before"),
        build_change("removed", "before", "features"),
    )
    return (
        decode_movies(versions, keep=["file_date"])
        .select("id", "file_date", stack_feature_lists())
        .withColumn("before", lag("features").over(history_window))
        .filter(col("before") != col("features"))
        .select("id", "file_date", "kind", inline(changes))
        .select(
            "id", "file_date", "kind", explode("diff").alias("feature"), "change_type"
        )
    )


def find_spelling_variants(movies: DataFrame) -> DataFrame:
    """Find spellings that differ only in case, surrounding spaces or Unicode form, with the most frequent variant."""
    spellings = (
        extract_movie_features(movies)
        .groupBy(*FEATURE_COLUMNS)
        .agg(count("*").alias("n_movies"))
        .withColumnRenamed("feature", "spelling")
        .withColumn("folded", normalize_text(col("spelling")))
        .transform(materialize)
    )
    variant_groups = (
        spellings.groupBy("kind", "folded")
        .agg(
            count("*").alias("n_spellings"),
            F.min(struct(-col("n_movies"), "spelling"))["spelling"].alias("preferred"),
        )
        .filter(col("n_spellings") > 1)
    )
    variants = lookup_join(spellings, variant_groups, ["kind", "folded"])
    return variants.select("kind", "spelling", "n_movies", "preferred")


def find_supplier_conflicts(
    catalog_movies: DataFrame, supplier_movies: DataFrame
) -> DataFrame:
    """Find the actors and types listed by only one source, for movies present in both."""
    catalog_movies = catalog_movies.withColumn("source", lit("catalog"))
    supplier_movies = supplier_movies.withColumn("source", lit("supplier"))
    # Use an outer explode so that a movie with no features still counts as present in its source.
    feature_sources = materialize(
        catalog_movies.unionByName(supplier_movies)
        .select("id", "source", stack_feature_lists())
        .select("id", "source", "kind", explode_outer("features").alias("feature"))
        .groupBy("id", *FEATURE_COLUMNS)
        .agg(F.min("source").alias("first"), F.max("source").alias("last"))
    )
    shared_movies = (
        feature_sources.groupBy("id")
        .agg((F.min("first") != F.max("last")).alias("in_both"))
        .filter("in_both")
    )
    single_source_features = feature_sources.filter(
        col("feature").isNotNull() & (col("first") == col("last"))
    )
    conflicts = lookup_join(single_source_features, shared_movies, "id", "left_semi")
    return conflicts.select("id", *FEATURE_COLUMNS, col("first").alias("listed_by"))


def _parse_movie_id() -> Column:
    return first_field(col("line")).alias("id")
