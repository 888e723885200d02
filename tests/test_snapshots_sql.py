"""Crawl-event queries against their reference SQL, and the approximate ones against exact counts."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from reelstats.operators import snapshots as ops
from reelstats.plans import snapshots
from reelstats.sources.tables import SNAPSHOT_SCHEMA
from tests.compare import assert_same_rows, duckdb_rows, rows_of

CASES = [
    (snapshots.snapshot_dedup, snapshots.SNAPSHOT_DEDUP_SQL),
    (snapshots.latest_film_scores, snapshots.LATEST_FILM_SCORES_SQL),
    (snapshots.daily_score_history, snapshots.DAILY_SCORE_HISTORY_SQL),
    (snapshots.vote_growth, snapshots.VOTE_GROWTH_SQL),
    (snapshots.score_movers, snapshots.SCORE_MOVERS_SQL),
    (snapshots.most_crawled_films, snapshots.MOST_CRAWLED_FILMS_SQL),
    (snapshots.late_arrival_report, snapshots.LATE_ARRIVAL_REPORT_SQL),
    (snapshots.snapshot_orphans, snapshots.SNAPSHOT_ORPHANS_SQL),
    (snapshots.crawl_channel_stats, snapshots.CRAWL_CHANNEL_STATS_SQL),
    (snapshots.score_volatility, snapshots.SCORE_VOLATILITY_SQL),
    (snapshots.source_disagreement, snapshots.SOURCE_DISAGREEMENT_SQL),
    (snapshots.score_change_events, snapshots.SCORE_CHANGE_EVENTS_SQL),
    (snapshots.weekly_trending_films, snapshots.WEEKLY_TRENDING_FILMS_SQL),
    (snapshots.score_shifts, snapshots.SCORE_SHIFTS_SQL),
    (snapshots.catalog_score_check, snapshots.CATALOG_SCORE_CHECK_SQL),
    (snapshots.refreshed_catalog, snapshots.CATALOG_REFRESH_FROM_SNAPSHOTS_SQL),
    (snapshots.catalog_refresh_from_snapshots, snapshots.CATALOG_REFRESH_FROM_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, root, query, sql, which):
    data_dir = f"{root}/{which}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_distinct_films_by_day_within_bound(spark, root, which):
    data_dir = f"{root}/{which}"
    got = {r.day: (r.events, r.distinct_films) for r in snapshots.approx_distinct_films_by_day(spark, data_dir).collect()}
    exact = duckdb_rows(
        data_dir,
        "SELECT CAST(crawled_at AS DATE), count(DISTINCT snapshot_id), count(DISTINCT movie_id) FROM film_snapshots GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, events, films in exact:
        g_events, g_films = got[day]
        assert g_events == events
        assert abs(g_films - films) <= max(0.05 * films, 1)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_heavy_hitters_bounds(spark, root, which):
    data_dir = f"{root}/{which}"
    got = {r.movie_id: r for r in snapshots.approx_heavy_hitters(spark, data_dir).collect()}
    exact = duckdb_rows(data_dir, "SELECT movie_id, count(*), (SELECT count(*) FROM film_snapshots) FROM film_snapshots GROUP BY 1")
    n = exact[0][2]
    for movie_id, rows, _ in exact:
        if rows >= 0.01 * n:
            assert movie_id in got
            assert abs(got[movie_id].approx_rows - rows) <= 0.001 * n
        if rows < 0.009 * n:
            assert movie_id not in got
    assert got, "the skewed test data always has a heavy hitter"


def _rank_ok(values_sorted, v, q):
    n = len(values_sorted)
    ranks = [i + 1 for i, x in enumerate(values_sorted) if x == v]
    return ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_score_quartiles_rank_bound(spark, root, which):
    from reelstats.plans.catalog import CLEANED_CATALOG_SQL

    data_dir = f"{root}/{which}"
    rows = duckdb_rows(data_dir, CLEANED_CATALOG_SQL + "SELECT year, rating_score FROM cleaned WHERE year > 1900")
    by_year: dict = {}
    for y, s in rows:
        by_year.setdefault(y, []).append(s)
    got = snapshots.approx_score_quantiles_by_year(spark, data_dir).collect()
    assert len(got) == len(by_year)
    for r in got:
        vals = sorted(by_year[r.year])
        assert r.movie_count == len(vals)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q), (r.year, q, v)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_vote_median_rank_bound(spark, root, which):
    from reelstats.plans.catalog import CLEANED_CATALOG_SQL

    data_dir = f"{root}/{which}"
    rows = duckdb_rows(
        data_dir,
        CLEANED_CATALOG_SQL
        + "SELECT CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's', rating_count FROM cleaned "
        "WHERE year >= 1950 AND year < 2026 AND rating_count IS NOT NULL",
    )
    by_dec: dict = {}
    for d, c in rows:
        by_dec.setdefault(d, []).append(c)
    got = snapshots.approx_vote_median_by_decade(spark, data_dir).collect()
    assert len(got) == len(by_dec)
    for r in got:
        vals = sorted(by_dec[r.decade])
        assert r.counted_rows == len(vals)
        assert _rank_ok(vals, r.median_count, 0.5)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_crawl_gap_stats(spark, root, which):
    data_dir = f"{root}/{which}"
    got = snapshots.crawl_gap_stats(spark, data_dir)
    assert_same_rows(got.drop("median_gap_seconds"), data_dir, snapshots.CRAWL_GAP_EXACT_SQL)
    gaps = defaultdict(list)
    for movie_id, gap in duckdb_rows(data_dir, snapshots.CRAWL_GAPS_SQL):
        gaps[movie_id].append(gap)
    for r in got.select("movie_id", "median_gap_seconds").collect():
        values = sorted(gaps.get(r.movie_id, []))
        if not values:
            assert r.median_gap_seconds is None
            continue
        n = len(values)
        slack = n // 10_000 + 1
        rank = math.ceil(0.5 * n) - 1
        lo, hi = values[max(rank - slack, 0)], values[min(rank + slack, n - 1)]
        assert lo - 1e-6 <= r.median_gap_seconds <= hi + 1e-6, (r.movie_id, r.median_gap_seconds, lo, hi)


def test_crawl_gaps_cross_hours_and_ties(spark):
    def at(h, m, s=0):
        return dt.datetime(2026, 3, 1, h, m, s)

    rows = [
        # film 1: two crawls in one hour, a quiet hour, a tie at 03:10 and a redelivered copy
        (1, 1, at(1, 5), at(1, 6), 7.0, 10, "web"),
        (2, 1, at(1, 50), at(1, 51), 7.1, 11, "app"),
        (3, 1, at(3, 10), at(3, 11), 7.1, 12, "web"),
        (4, 1, at(3, 10), at(4, 0), None, None, "api"),
        (4, 1, at(3, 10), at(4, 0), None, None, "api"),
        (5, 1, at(5, 0), at(9, 0), 7.2, 13, "web-mirror"),
        # film 2: crawled once
        (6, 2, at(2, 0), at(2, 1), 6.0, 5, "web"),
    ]
    events = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    gaps = {r.snapshot_id: r.gap_seconds for r in ops.crawl_gaps(events).collect()}
    assert gaps == {1: None, 2: 2700.0, 3: 4800.0, 4: 0.0, 5: 6600.0, 6: None}
    stats = {r.movie_id: r for r in ops.crawl_gap_stats(events).collect()}
    assert stats[1].crawls == 5
    assert stats[1].max_gap_seconds == 6600.0
    assert stats[1].mean_gap_seconds == (at(5, 0) - at(1, 5)).total_seconds() / 4
    assert stats[1].median_gap_seconds == 2700.0
    assert stats[2].crawls == 1
    assert stats[2].mean_gap_seconds is None and stats[2].max_gap_seconds is None


def test_catalog_refresh_rerun_changes_nothing(spark, root, scratch_dir):
    data_dir = f"{root}/odd"
    path = f"{scratch_dir}/current_catalog"
    first = sorted(rows_of(snapshots.catalog_refresh_from_snapshots(spark, data_dir, path).collect()), key=str)
    again = snapshots.catalog_refresh_from_snapshots(spark, data_dir, path)
    assert sorted(rows_of(again.collect()), key=str) == first
    assert_same_rows(again, data_dir, snapshots.CATALOG_REFRESH_FROM_SNAPSHOTS_SQL)
