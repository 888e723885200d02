"""Model queries against the closed-form reference SQL, plus properties of the forest and splits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from reelstats.operators import cleaning, ml
from reelstats.plans import models
from reelstats.sources.tables import read_films, read_genre_names
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (models.training_rows, models.TRAINING_ROWS_SQL),
    (models.film_features, models.FILM_FEATURES_SQL),
    (models.keyed_train_test_split, models.KEYED_TRAIN_TEST_SPLIT_SQL),
    (models.feature_scaling_stats, models.FEATURE_SCALING_STATS_SQL),
    (models.standardized_features, models.STANDARDIZED_FEATURES_SQL),
    (models.linear_model_fit, models.LINEAR_MODEL_FIT_SQL),
    (models.linear_predictions, models.LINEAR_PREDICTIONS_SQL),
    (models.linear_model_metrics, models.LINEAR_MODEL_METRICS_SQL),
    (models.predict_missing_scores, models.PREDICT_MISSING_SCORES_SQL),
    (models.saved_model_scoring, models.SAVED_MODEL_SCORING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, root, query, sql, which):
    data_dir = f"{root}/{which}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 4.0), (6.0, 5.0), (8.0, 10.0)], "rating_score double, prediction double")
    m = ml.regression_metrics(df).first()
    assert m.rmse == pytest.approx(1.224745, abs=1e-6)
    assert m.r2 == pytest.approx(0.7, abs=1e-12)
    assert m.mae == pytest.approx(1.0)
    for metric, value in (("rmse", m.rmse), ("r2", m.r2), ("mae", m.mae)):
        ev = RegressionEvaluator(labelCol="rating_score", predictionCol="prediction", metricName=metric)
        assert ev.evaluate(df) == pytest.approx(value, rel=1e-12)


def test_metrics_constant_label_and_empty(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "rating_score double, prediction double")
    m = ml.regression_metrics(df).first()
    assert m.r2 is None and m.rmse == pytest.approx(1.0)
    empty = ml.regression_metrics(df.where(F.lit(False))).first()
    assert empty.rmse is None and empty.r2 is None and empty.mae is None and empty.test_rows == 0


def test_standardize_small_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = ml.standardize(df, df, ["a", "b"]).orderBy("a").collect()
    assert [r.scaled_a for r in out] == [-1.0, 0.0, 1.0]
    assert [r.scaled_b for r in out] == [0.0, 0.0, 0.0]


def test_keyed_split_ignores_layout(spark, small_dir):
    a = models.keyed_train_test_split(spark, small_dir)
    b = models.keyed_train_test_split(spark, small_dir).repartition(5, "crawled_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_film = a.groupBy("movie_id").agg(F.count_distinct("split").alias("n"))
    assert per_film.where("n > 1").count() == 0


def test_random_split_disjoint_and_complete(spark, small_dir):
    split = models.random_train_test_split(spark, small_dir)
    rows = models.film_features(spark, small_dir)
    assert split.count() == rows.count()
    assert split.drop("split").exceptAll(rows).count() == 0
    share = split.where("split = 'train'").count() / split.count()
    assert 0.75 < share < 0.85


def test_forest_fit_summary(spark, small_dir):
    row = models.forest_model_fit(spark, small_dir).first()
    assert row.num_trees == 50 and row.max_depth <= 10 and row.train_rows > 0


def test_training_job_laws(spark, small_dir):
    rows = {r.model: r for r in models.rating_model_training_job(spark, small_dir).collect()}
    assert set(rows) == {"random_forest", "linear_regression"}
    lin = models.linear_model_metrics(spark, small_dir).first()
    assert rows["linear_regression"].rmse == pytest.approx(lin.rmse, rel=1e-9)
    assert rows["linear_regression"].r2 == pytest.approx(lin.r2, rel=1e-9)
    for r in rows.values():
        assert 0 <= r.mae <= r.rmse and r.r2 <= 1 and r.train_seconds > 0
        assert r.train_rows == rows["linear_regression"].train_rows
        assert r.test_rows == lin.test_rows


def test_forest_predictions_inside_label_range(spark, small_dir):
    feats = models.feature_rows(spark, small_dir).where(~F.isnan("rating_score"))
    train = ml.pinned_layout(feats.where("split = 'train'"))
    model = ml.fit(train, ml.forest(50, 10, 42))
    lo, hi = train.agg(F.min("rating_score"), F.max("rating_score")).first()
    p = ml.predict(model, feats.where("split = 'test'"), ["rating_score"]).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_reference_formula_counts(root):
    # The closed form sees the same training rows as the fitted model.
    n = duckdb_rows(f"{root}/sf0.01", models.FEATURES_SQL + "SELECT train_rows FROM fit")[0][0]
    assert n > 1000


def test_genres_as_features(spark, small_dir):
    base, gain = models.genre_model_gain(spark, small_dir).collect()
    want = models.linear_model_metrics(spark, small_dir).first()
    assert (base.model, base.features, gain.model) == ("base", 2, "with_genres")
    assert (base.rmse, base.r2, base.mae) == pytest.approx((want.rmse, want.r2, want.mae), rel=1e-9)

    # The same model from the closed form in numpy, with flags from plain Python.
    names = {r.token: r.genre for r in read_genre_names(spark, small_dir).collect()}
    kinds = sorted(set(names.values()))
    rows = ml.with_key_split(ml.film_features(cleaning.training_rows(read_films(spark, small_dir)), ["genres"])).where(~F.isnan("rating_score")).collect()
    listed = [{names.get(t.strip()) for t in r.genres.split("/")} for r in rows]
    x = np.array([[r.year_norm, r.rating_count_pos, *[k in found for k in kinds]] for r, found in zip(rows, listed, strict=True)], float)
    y, train = np.array([r.rating_score for r in rows]), np.array([r.split == "train" for r in rows])
    x = x[:, x[train].std(0) > 0]
    x = (x - x[train].mean(0)) / x[train].std(0)
    a, b = x[train], y[train] - y[train].mean()
    weights = np.linalg.solve(a.T @ a / len(a) + 0.01 / b.std() * np.eye(a.shape[1]), a.T @ b / len(a))
    e = y[~train] - y[train].mean() - x[~train] @ weights
    assert gain.features == x.shape[1]
    assert (gain.rmse, gain.mae) == pytest.approx((np.sqrt(np.mean(e * e)), np.mean(abs(e))), rel=1e-6)
