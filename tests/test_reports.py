"""Genre pair and running-time reports on small hand-built catalogues with odd rows."""

from __future__ import annotations

from reelstats.operators import genres, reports

LOOKUP = [("剧情", "Drama", "zh"), ("Drama", "Drama", "en"), ("爱情", "Romance", "zh"), ("Comedy", "Comedy", "en")]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "movie_id long, year int, rating_score double, genres string, runtime_min int")


def test_genre_pairs_count_each_row_once(spark):
    films = _catalog(
        spark,
        [
            (1, 2000, 8.0, "剧情/Drama/爱情", 100),  # Drama named twice, in two languages
            (2, 2001, 6.0, " 爱情 / Comedy /剧情/", 90),  # padding and a trailing separator
            (3, 2002, 7.0, "Comedy", 95),  # one genre: no pair
            (4, 2003, 5.0, "comedy/Unknown", 80),  # lower case and unknown tokens are not in the lookup
            (5, 2004, 9.0, None, 120),
            (6, 2005, 4.0, "", 110),
        ],
    )
    lookup = spark.createDataFrame(LOOKUP, "token string, genre string, lang string")
    got = {(r.genre_a, r.genre_b): (r.movie_count, r.avg_rating) for r in genres.genre_pair_counts(films, lookup).collect()}
    assert got == {
        ("Drama", "Romance"): (2, 7.0),
        ("Comedy", "Drama"): (1, 6.0),
        ("Comedy", "Romance"): (1, 6.0),
    }


def test_runtime_median_even_and_odd_counts(spark):
    films = _catalog(
        spark,
        [
            (1, 1994, 7.0, None, 90),
            (2, 1995, 7.0, None, 100),
            (3, 1999, 7.0, None, 100),
            (4, 1991, 7.0, None, 130),  # 1990s: 90, 100, 100, 130 -> median 100
            (5, 1990, 7.0, None, 0),  # zero and implausible running times are left out
            (6, 1990, 7.0, None, 900),
            (7, 1990, 7.0, None, None),
            (8, 2001, 7.0, None, 95),  # 2000s: 95, 120 -> median 107.5
            (9, 2009, 7.0, None, 120),
            (10, 1949, 7.0, None, 100),  # before 1950
            (11, None, 7.0, None, 100),
        ],
    )
    got = {r.decade: (r.movie_count, r.avg_runtime, r.median_runtime) for r in reports.runtime_by_decade(films).collect()}
    assert got == {"1990s": (5, 264.0, 100.0), "2000s": (2, 107.5, 107.5)}
