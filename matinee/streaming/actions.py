"""Streaming jobs that incrementally update tables as action log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from matinee.functions.times import HOUR, period_start, utc_date
from matinee.jobs.incremental_recommend import IncrementalRecommender
from matinee.jobs.user_actions import parse_and_quarantine_actions
from matinee.operators.joins import catalog_join, lookup_join
from matinee.operators.ordered import first_k, top_k
from matinee.plans.actions import count_views, decode_actions, decode_timed_actions
from matinee.plans.facts import (
    ACTOR_TYPE_KEY,
    FACT_COLUMNS,
    count_facts,
    count_movie_facts,
    select_fact_arrays,
    build_movie_cells,
    explode_facts,
)
from matinee.sources.files import write_fact_lines
from matinee.sources.keyed import BucketedTable
from matinee.sources.scratch import materialize
from matinee.sources.tables import FACT_SCHEMA
from matinee.streaming.job import TableJob


class ActionAnalytics(TableJob):
    """Append analytics facts to `<folder>/facts` and maintain totals per actor and movie type.

    Each batch writes to its own subfolder, which is overwritten on replay.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._lists = materialize(select_fact_arrays(movies))
        self._cells = materialize(
            build_movie_cells(self._lists.withColumnRenamed("item_id", "id"))
        )
        self._counted = BucketedTable(
            spark, f"{folder}/counted_users", FACT_SCHEMA, bucket_by="user_id"
        )
        self.tables.append(self._counted)
        schema = "actor string, movie_type string, n_facts bigint, n_users bigint"
        self._totals = self.summary_table("totals", schema, self._combine)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        actions_df = parse_and_quarantine_actions(
            batch_df, f"{self.folder}/quarantine/batch_id={batch_id}"
        )
        facts_df = explode_facts(catalog_join(actions_df, self._lists, "item_id"))
        write_fact_lines(
            facts_df.select(*FACT_COLUMNS), f"{self.folder}/facts/batch_id={batch_id}"
        )
        views_df = materialize(count_views(actions_df))
        new_users_df = self._counted.missing(
            count_facts(views_df, self._cells, ACTOR_TYPE_KEY),
            are_distinct=True,
            owners=views_df,
        )
        # Fact counts do not depend on the user, so compute them per movie rather than per user.
        fact_counts_df = count_movie_facts(views_df, self._lists)
        increments_df = fact_counts_df.select(
            *ACTOR_TYPE_KEY, "n_facts", lit(0).alias("n_users")
        ).unionByName(
            new_users_df.select(
                *ACTOR_TYPE_KEY, lit(0).alias("n_facts"), lit(1).alias("n_users")
            )
        )
        # Commit the totals first: once the users are stored, a replay would no longer detect them as new.
        self._totals.add(increments_df, batch_id)
        self._counted.append(new_users_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.totals()

    @staticmethod
    def _combine(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*ACTOR_TYPE_KEY).agg(
            *[F.sum(c).alias(c) for c in ("n_facts", "n_users")]
        )


class RecommendUpsert(TableJob):
    """Update the recommendation store in `<folder>/store`, inserting only new user-item pairs."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._movies = movies
        self._recommender = IncrementalRecommender(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._recommender.add(decode_actions(batch_df), self._movies)
        # The recommender has persisted the movie features, so later batches do not need to pass them.
        self._movies = self._movies.limit(0)

    def result(self) -> DataFrame:
        return self._recommender.store.read()


class TrendingMovies(TableJob):
    """Maintain the top `k` movies by action count per hour. Late-arriving actions update the rankings.

    Counts only increase, so a movie can enter the top `k` only in a batch that has actions for it.
    Each batch appends the top `k` of its own movies, ranked by their updated totals.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self._k = k
        schema = "hour_start timestamp, item_id string, n_actions bigint"
        partition_date = utc_date("hour_start")
        self._counts = self.summary_table(
            "counts", schema, self._combine, partition_date
        )
        self._lists = self.summary_table("lists", schema, self._leaders, partition_date)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        actions_df = decode_timed_actions(batch_df).select(
            period_start("acted_at", HOUR).alias("hour_start"),
            "item_id",
            lit(1).alias("n_actions"),
        )
        batch_counts_df = materialize(self._combine(actions_df))
        self._counts.append(batch_counts_df, batch_id)
        stored_df = self._counts.read(self._counts.partitions_of(batch_counts_df))
        changed_df = lookup_join(
            stored_df, batch_counts_df, ["hour_start", "item_id"], "left_semi"
        )
        self._lists.add(self._combine(changed_df), batch_id)

    def result(self) -> DataFrame:
        return self._lists.totals().select(
            "hour_start", "rank_no", "item_id", "n_actions"
        )

    def _leaders(self, totals_df: DataFrame) -> DataFrame:
        latest_df = totals_df.groupBy("hour_start", "item_id").agg(
            F.max("n_actions").alias("n_actions")
        )
        return top_k(latest_df, ["hour_start"], [desc("n_actions"), "item_id"], self._k)

    @staticmethod
    def _combine(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start", "item_id").agg(
            F.sum("n_actions").alias("n_actions")
        )


class HeavyHitterMovies(TableJob):
    """Find the movies with a large share of all actions, using a fixed-size sketch.

    Uses a Misra-Gries summary, merged as in Agarwal et al. (2012). With c counters, a count is
    underestimated by at most 1 / (c + 1) of all actions and never overestimated. Every movie with
    at least `min_share` of the actions is reported, and none with less than 75% of that share.
    """

    def __init__(self, spark: SparkSession, folder: str, min_share: float = 0.002):
        super().__init__(spark, folder)
        self._reported_share = 0.75 * min_share
        self._n_counters = int(4 / min_share)
        # The row with a null item_id holds the total action count.
        self.summary = self.table("summary", "item_id string, n_actions bigint")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        n_actions = col("n_actions")
        batch_counts_df = (
            decode_actions(batch_df)
            .rollup("item_id")
            .agg(count("*").alias("n_actions"))
        )
        by_item = self.summary.read().unionByName(batch_counts_df).groupBy("item_id")
        counts_df = by_item.agg(F.sum(n_actions).alias("n_actions"))
        # In rank order: the grand total, the retained counters, then the largest evicted counter.
        n_rows = self._n_counters + 2
        top_counts_df = materialize(first_k(counts_df, [-n_actions, "item_id"], n_rows))
        decrement = (
            top_counts_df.filter(col("rank_no") == n_rows).select(n_actions).scalar()
        )
        adjusted_count = coalesce(
            when(col("item_id").isNotNull(), n_actions - decrement), n_actions
        )
        summary_df = top_counts_df.withColumn("n_actions", adjusted_count).filter(
            n_actions > 0
        )
        self.summary.overwrite(summary_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        summary_df = self.summary.read()
        total_actions = summary_df.select(F.max("n_actions")).scalar()
        heavy_hitters_df = summary_df.dropna().filter(
            col("n_actions") >= self._reported_share * total_actions
        )
        return heavy_hitters_df.withColumnRenamed("n_actions", "approx_actions")
