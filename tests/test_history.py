"""Reports on the history of films and its streams, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import io
import math
from collections import Counter
from contextlib import redirect_stdout
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelstats.functions.columns import split_tokens
from reelstats.operators import cleaning, genres, runs, shifts
from reelstats.plans import catalog
from reelstats.sources.tables import read_films, read_genre_names, read_snapshots
from tests.compare import rows_of

HALF_HOUR, MONTH = dt.timedelta(minutes=30), dt.timedelta(days=30)


def _crawls(spark, data_dir) -> dict:
    """Film to its distinct events in order: time, id, source and score."""
    found: dict = {}
    for film, *event in set(rows_of(read_snapshots(spark, data_dir).select("movie_id", "crawled_at", "snapshot_id", "source", "rating_score").collect())):
        found.setdefault(film, []).append(tuple(event))
    return {film: sorted(events, key=lambda e: e[:2]) for film, events in found.items()}


def test_runs_merge_in_any_order(spark):
    minute = 60_000_000

    def crawl(*minutes):
        rows = [(1, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m), "web") for m in minutes]
        return runs.runs_of(spark.createDataFrame(rows, "movie_id long, crawled_at timestamp, source string"), 30 * minute - 1)

    stored = crawl(0, 29, 59, 100, 5000)
    assert sorted(r.events for r in stored.collect()) == [1, 1, 1, 2]
    changes = {r.first_at.minute + 60 * r.first_at.hour: r.events for r in runs.updated(stored, crawl(45, 74), 30 * minute - 1).collect()}
    # The two crawls join three runs, of which the later ones are written as gone; the far one is not touched.
    assert changes == {0: 6, 59: 0, 100: 0}


def test_sets_equal_counts_of_all_combinations(spark, small_dir):
    films, names = cleaning.latest_record(read_films(spark, small_dir)), read_genre_names(spark, small_dir)
    known = {r.token: r.genre for r in names.collect()}
    baskets = []
    for g, r in films.select(split_tokens("genres"), split_tokens("regions")).collect():
        baskets.append({("g", known[t]) for t in g or [] if known.get(t)} | {("r", t) for t in r or []})
    counts = Counter(frozenset(c) for b in baskets for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    total, want = len(baskets), {}
    for items, n in counts.items():
        if len(items) > 1 and 100 * n >= total:
            parts = [tuple(sorted(v for k, v in items if k == kind)) for kind in "gr"]
            want[tuple(parts)] = (n, pytest.approx(n / total), pytest.approx(n / total / math.prod(counts[frozenset([i])] / total for i in items)))
    got = {(tuple(r.genres), tuple(r.regions)): (r.films, r.share, r.lift) for r in genres.genre_region_sets(films, names).collect()}
    assert got == want and len(got) > 20
    assert genres.genre_region_sets(films.limit(0), names).count() == 0


def test_subtotals_add_up(spark, small_dir):
    rows = catalog.catalog_subtotals(spark, small_dir).collect()
    total = catalog.cleaned_catalog(spark, small_dir).count()
    for chosen in ((False, False, False), (True, False, False), (False, True, False), (True, True, False)):
        assert sum(r.movie_count for r in rows if r[:3] == chosen) == total


def test_shifts_read_and_deal_out_events_once(spark, scratch_dir):
    # Invented events: copies, missing scores, times and films, and several events a day.
    day = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    events = [(1, 1, None, 2.0), *[(10 + i, 1, day(1, i), 2.0) for i in range(5)], *[(20 + i, 1, day(2 + i // 2, i), 8.0) for i in range(6)]]
    events += [(30 + i, None, day(1 + i), float(i > 5)) for i in range(12)] + [(50, 1, day(1), None), (51, 1, day(1), float("nan"))]
    events += [(60 + i, 2, day(1, i), float(i > 6)) for i in range(12)] + [(80 + i, 3, day(1 + i), 5.0) for i in range(12)]
    spark.createDataFrame([*events, *events[3:9]], "snapshot_id long, movie_id long, crawled_at timestamp, rating_score double").write.parquet(f"{scratch_dir}/events")
    found = shifts.score_shifts(spark.read.parquet(f"{scratch_dir}/events"))
    assert sorted(tuple(r)[:6] for r in found.collect()) == [(1, day(2), 6, 6, 2.0, 8.0), (2, day(1, 7), 7, 5, 0.0, 1.0)]
    with redirect_stdout(io.StringIO()) as out:
        found.explain()
    ran = out.getvalue().partition("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1 and "ReusedExchange" in ran
