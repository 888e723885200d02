"""The general relational steps on rows made up for the test, odd values included."""

from __future__ import annotations

import math

from reelstats.operators import cleaning, relational


def _rows(spark):
    return spark.createDataFrame(
        [(1, 1899, 7.0), (2, 1900, None), (3, 1901, float("nan")), (4, None, 5.5), (5, 2026, 8.0)],
        "id int, year int, score double",
    )


def test_filters(spark):
    df = _rows(spark)
    assert [r.id for r in relational.filter_null(df, "score").collect()] == [2]
    assert sorted(r.id for r in relational.filter_not_null(df, ["year", "score"]).collect()) == [1, 3, 5]
    assert sorted(r.id for r in relational.filter_range(df, "year", gt=1900).collect()) == [3, 5]
    assert sorted(r.id for r in relational.filter_range(df, "year", ge=1900, lt=2026).collect()) == [2, 3]


def test_missing_numbers_are_dropped_but_train_as_given(spark):
    df = _rows(spark)
    assert sorted(r.id for r in cleaning.drop_missing(df, ["year", "score"]).collect()) == [1, 5]
    films = df.selectExpr("id AS movie_id", "'' AS title", "score AS rating_score", "1L AS rating_count", "year", "'Drama' AS genres", "now() AS crawled_at")
    assert sorted(r.movie_id for r in cleaning.training_rows(films).collect()) == [3, 5]


def test_sql(spark):
    df = _rows(spark)
    got = relational.run_sql(
        spark, "WITH a AS (SELECT * FROM t WHERE year > 1900) SELECT count(*) AS n, max(score) AS m FROM a", t=df
    ).first()
    assert got.n == 2 and math.isnan(got.m)
