"""Whole runs on folders and tables, and reports that SQL cannot state."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel

from reelstats.operators import  titles
from reelstats.plans import  models
from reelstats.sources.tables import CATALOG_COLUMNS
from tests.compare import rows_of

HEADER = ",".join(CATALOG_COLUMNS)


def _sorted(df):
    return sorted(rows_of(df.collect()), key=repr)


def test_same_titles_ignore_case_composition_and_space(spark):
    films = [
        (1, "\u00c9t\u00e9", 1990), (2, " e\u0301TE\u0301\n", 1990), (3, "\u00e9t\u00e9", None), (4, "ete", 1990),
        (5, " ", 1990), (6, "\u3000", 1990), (7, "Stra\u00dfe  9", 2000), (8, "STRASSE\u00a09", 2001), (9, "Strasse-9", 2001),
    ]
    got = titles.same_title_films(spark.createDataFrame(films, "movie_id long, title string, year int"))
    assert sorted((r.movie_id, r.group_id, r.title_films, r.same_year_films) for r in got.collect()) == [
        (1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, None), (7, 7, 2, 1), (8, 7, 2, 1),
    ]


def test_penalty_search_picks_the_least_error(spark, small_dir, scratch_dir):
    rows = models.ridge_penalty_search(spark, small_dir, f"{scratch_dir}/model").collect()
    assert [r.penalty for r in rows] == list(models.PENALTIES) and {r.folds for r in rows} == {5}
    assert [r.chosen for r in rows] == [r is min(rows, key=lambda r: r.mean_rmse) for r in rows]
    assert PipelineModel.load(f"{scratch_dir}/model").stages
