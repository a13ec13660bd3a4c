"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from matinee.jobs.viewer_sketches import ViewerSketches
from matinee.plans.feeds import TICK_SCHEMA
from matinee.plans.market import estimate_price_quantiles
from matinee.queries import audience, market, recommendations, viewer_streams
from matinee.queries.inputs import ACTIONS_CTE, FACTS_CTE, FEEDS_CTE
from matinee.streaming.actions import HeavyHitterMovies
from tests.support import utc_time, make_df, make_lines_df, collect_rows

EXACT_COUNT_SQL = {
    audience.approx_feature_audience: f"""
        WITH {FACTS_CTE} SELECT kind, feature, count(DISTINCT user_id) FROM fact_features GROUP BY ALL
    """,
    recommendations.approx_recommend_counts: f"WITH {FACTS_CTE} SELECT user_id, count(*) FROM pairs GROUP BY ALL",
    audience.approx_weekly_viewers: f"""
        WITH {ACTIONS_CTE}
        SELECT d.item_id, d.file_date, count(DISTINCT user_id)
        FROM (SELECT DISTINCT item_id, file_date FROM actions) d
        JOIN actions a ON a.item_id = d.item_id AND d.file_date - a.file_date BETWEEN 0 AND 6
        GROUP BY ALL
    """,
}


@pytest.mark.parametrize("query", EXACT_COUNT_SQL)
def test_approx_distinct_counts_are_within_tolerance(archive, query):
    exact_counts = {row[:-1]: row[-1] for row in archive.sql(EXACT_COUNT_SQL[query])}
    estimates = collect_rows(archive.run(query))
    assert Counter(row[:-1] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        assert row[-1] == pytest.approx(exact_counts[row[:-1]], rel=0.05, abs=1)


def test_daily_sketches_stay_small_and_count_returning_viewers_once(spark, tmp_path):
    def make_viewers_df(day: int, start_id: int, end_id: int):
        users_df = spark.range(start_id, end_id).select(
            col("id").cast("string").alias("user_id")
        )
        return users_df.withColumns(
            {"item_id": lit("hit"), "file_date": lit(date(2024, 3, day))}
        )

    sketches = ViewerSketches(spark, str(tmp_path))
    sketches.add(
        make_viewers_df(1, 0, 200_000).union(make_viewers_df(7, 150_000, 220_000))
    )
    sketches.add(
        make_viewers_df(7, 150_000, 250_000).union(make_viewers_df(8, 240_000, 260_000))
    )
    weekly_counts = {
        day.day: n_users for _, day, n_users in collect_rows(sketches.weekly_viewers())
    }
    assert weekly_counts == pytest.approx(
        {1: 200_000, 7: 250_000, 8: 110_000}, rel=0.05
    )
    assert max(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 12_000


def assert_quantiles(estimates: tuple, prices: list[float]) -> None:
    for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
        assert estimate in prices
        assert (
            sum(price <= estimate for price in prices) / len(prices) >= quantile - 0.01
        )
        assert (
            sum(price < estimate for price in prices) / len(prices) <= quantile + 0.01
        )


def test_quantiles_of_small_large_and_constant_groups():
    rng = random.Random(1)
    stock_prices = {
        str(n): [round(rng.lognormvariate(5, 1), 2) for _ in range(n)]
        for n in (1, 2, 19, 21, 20_000)
    }
    stock_prices[""] = [7.0] * 50
    ticks = [
        (0, name, utc_time("05 23:59:59"), price)
        for name, prices in stock_prices.items()
        for price in prices
    ]
    rows = collect_rows(
        estimate_price_quantiles(make_df(ticks, TICK_SCHEMA).repartition(8))
    )
    assert {row[:3] for row in rows} == {
        (name, date(2024, 3, 5), len(stock_prices[name])) for name in stock_prices
    }
    for row in rows:
        assert_quantiles(row[3:], stock_prices[row[0]])


def test_quantiles_on_archive_data(archive):
    daily_prices = archive.sql(
        f"WITH {FEEDS_CTE} SELECT name, event_ts::DATE, list(price) FROM ticks GROUP BY ALL"
    )
    rows = collect_rows(archive.run(market.approx_price_quantiles))
    for row, (name, day, prices) in zip(
        sorted(rows), sorted(daily_prices), strict=True
    ):
        assert row[:3] == (name, day, len(prices))
        assert_quantiles(row[3:], prices)


def assert_heavy_hitters(
    estimates: dict[str, int], exact_counts: Counter, min_share: float
) -> None:
    threshold = min_share * exact_counts.total()
    assert {
        item for item, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= threshold / 2
        assert 0 <= exact_counts[item] - estimate <= threshold / 2


def test_heavy_hitters_on_archive_data(archive):
    exact_counts = Counter(
        item
        for (item,) in archive.sql(f"WITH {ACTIONS_CTE} SELECT item_id FROM actions")
    )
    assert_heavy_hitters(
        dict(collect_rows(archive.run(viewer_streams.approx_hot_movies))),
        exact_counts,
        0.002,
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    batches = [
        ["early"] * 150 + [""] * 3 + [f"a{n % 200}" for n in range(800)],
        [""] * 70 + [f"b{n % 90}" for n in range(900)],
        [""] * 77 + ["late"] * 150 + ["lukewarm"] * 70 + [f"c{n}" for n in range(780)],
    ]
    job = HeavyHitterMovies(spark, str(tmp_path), min_share=0.05)
    for batch_id in (0, 1, 1, 2):
        job.apply(
            make_lines_df("unreadable", *[f"u_!_{item}" for item in batches[batch_id]]),
            batch_id,
        )
        assert job.summary.read().count() <= 81
    assert_heavy_hitters(
        dict(collect_rows(job.result())), Counter(sum(batches, [])), 0.05
    )
