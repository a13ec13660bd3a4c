"""Incrementally update the recommendation store from new actions and catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.running import running
from matinee.operators.joins import lookup_join
from matinee.plans.actions import decode_actions
from matinee.plans.movies import FEATURE_COLUMNS, is_complete, extract_movie_features
from matinee.plans.recommend import find_matching_pairs
from matinee.plans.tastes import TasteIndex
from matinee.sources.files import read_lines, read_movie_detail
from matinee.sources.keyed import BucketedTable, open_recommendation_store
from matinee.sources.scratch import is_empty, materialize
from matinee.sources.tables import PAIR_SCHEMA

_ITEM_FEATURES_SCHEMA = "item_id string, kind string, feature string"


class IncrementalRecommender:
    """Maintains the recommendation store and the state tables it is derived from.

    A pair joins a view, a feature of the viewed movie and a candidate (a watched movie with that feature),
    so it can be new only if one of these is new. New input never removes a pair, so all tables are append-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = open_recommendation_store(spark, f"{path}/store")
        self._views = BucketedTable(
            spark, f"{path}/views", PAIR_SCHEMA, bucket_by="item_id"
        )
        self._catalog = BucketedTable(
            spark,
            f"{path}/catalog_features",
            _ITEM_FEATURES_SCHEMA,
            bucket_by="item_id",
        )
        self._offers = BucketedTable(
            spark,
            f"{path}/watched_features",
            _ITEM_FEATURES_SCHEMA,
            bucket_by="feature",
        )

    def add(self, actions: DataFrame, movies: DataFrame) -> DataFrame:
        """Ingest a batch of actions and movie rows and return the newly inserted pairs.

        Derived tables are written before their source tables. After a failure at any point, a retry
        therefore detects the same input as new and completes the update.
        """
        new_views = self._views.missing(actions)
        new_features = self._catalog.missing(
            extract_movie_features(movies.filter(is_complete()))
        )
        # Reprocess existing views of any movie that gained a feature.
        views = _union_with_stored(new_views, self._views, new_features, ["item_id"])
        features = _union_with_stored(
            new_features, self._catalog, new_views, ["item_id"]
        )
        features = materialize(
            lookup_join(
                features, materialize(views.select("item_id").distinct()), "item_id"
            )
        )
        new_candidates = self._offers.missing(features)
        new_pairs = self._store_new(TasteIndex(views, features), new_candidates)
        for table, df in [
            (self._offers, new_candidates),
            (self._views, new_views),
            (self._catalog, new_features),
        ]:
            if not is_empty(df):
                table.append(df)
        return new_pairs

    def _store_new(
        self, changed_index: TasteIndex, new_candidates: DataFrame
    ) -> DataFrame:
        """Insert pairs from matching changed views to all candidates and existing views to new candidates."""
        candidates = _union_with_stored(
            new_candidates, self._offers, changed_index.item_features, FEATURE_COLUMNS
        )
        pairs = find_matching_pairs(changed_index.routes(), candidates)
        if self.store.version == 0:
            return self.store.extend(pairs, are_distinct=True)
        if not is_empty(new_candidates):
            features = materialize(
                _read_matching_rows(self._offers, new_candidates, FEATURE_COLUMNS)
            )
            existing_index = TasteIndex(
                materialize(_read_matching_rows(self._views, features, ["item_id"])),
                features,
            )
            pairs = pairs.unionByName(
                find_matching_pairs(existing_index.routes(), new_candidates)
            )
        return self.store.extend(pairs)


def extend_recommendations(
    spark: SparkSession,
    job_name: str,
    actions_path: str,
    movie_detail_path: str,
    output_path: str,
) -> None:
    """Append recommendations derived from new action files and movie details to `<output_path>/store`."""
    with running(spark, job_name):
        actions = decode_actions(read_lines(spark, actions_path))
        movies = read_movie_detail(spark, movie_detail_path)
        IncrementalRecommender(spark, output_path).add(actions, movies)


def _read_matching_rows(
    table: BucketedTable, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Read rows matching `lookup_df` on `keys`. One key is the bucket column, so other buckets are pruned."""
    return lookup_join(
        table.near(lookup_df),
        materialize(lookup_df.select(*keys).distinct()),
        keys,
        "left_semi",
    )


def _union_with_stored(
    new_df: DataFrame, table: BucketedTable, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the materialized union of `new_df` and the stored rows matching `lookup_df` on `keys`."""
    if table.version == 0 or is_empty(lookup_df):
        return new_df
    return materialize(new_df.unionByName(_read_matching_rows(table, lookup_df, keys)))
