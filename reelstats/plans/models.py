"""Training-job queries: rows, features, splits, scaling, ridge and forest models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import is_missing, normalize_year, positive_count
from reelstats.operators import cleaning, genres, ml
from reelstats.sources.tables import read_films, read_genre_names
from reelstats.workspace import new_run_dir


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue rows usable for training."""
    return cleaning.training_rows(read_films(spark, data_dir), 1900, ())


TRAINING_ROWS_SQL = """
SELECT movie_id, title, rating_score, rating_count, year, genres, crawled_at FROM films
WHERE rating_score IS NOT NULL AND rating_count IS NOT NULL AND year IS NOT NULL AND genres IS NOT NULL
  AND year > 1900
"""


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every training row with its keyed split."""
    return ml.with_key_split(ml.film_features(cleaning.training_rows(read_films(spark, data_dir))))


def film_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two model features of every training row."""
    return ml.film_features(cleaning.training_rows(read_films(spark, data_dir)))


# Reference SQL prefix: features, keyed split, training statistics, scaled features.
FEATURES_SQL = """
WITH tr AS (
  SELECT * FROM films
  WHERE rating_score IS NOT NULL AND rating_count IS NOT NULL AND year IS NOT NULL AND genres IS NOT NULL
    AND year > 1900
),
feat AS (
  SELECT movie_id, crawled_at, rating_score, (year - 1950) / 100.0 AS year_norm,
         CASE WHEN rating_count > 0 THEN CAST(rating_count AS DOUBLE) ELSE 1.0 END AS rating_count_pos,
         CASE WHEN CAST('0x' || substr(md5('42:' || CAST(movie_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 8000
              THEN 'train' ELSE 'test' END AS split
  FROM tr
),
stats AS (
  SELECT avg(year_norm) FILTER (WHERE fit) AS m1, stddev_samp(year_norm) FILTER (WHERE fit) AS s1,
         avg(rating_count_pos) FILTER (WHERE fit) AS m2, stddev_samp(rating_count_pos) FILTER (WHERE fit) AS s2
  FROM (SELECT *, split = 'train' AND NOT (CAST(rating_score AS VARCHAR) = 'nan') AS fit FROM feat)
),
std AS (
  SELECT f.movie_id, f.crawled_at, f.split, f.rating_score,
         CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (year_norm - m1) / s1 END AS scaled_year_norm,
         CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (rating_count_pos - m2) / s2 END AS scaled_rating_count_pos
  FROM feat f, stats
),
moments AS (
  SELECT count(*) FILTER (WHERE fit) AS n, avg(rating_score) FILTER (WHERE fit) AS ybar,
         stddev_pop(rating_score) FILTER (WHERE fit) AS s,
         coalesce(corr(scaled_year_norm, scaled_rating_count_pos) FILTER (WHERE fit), 0) AS r,
         coalesce(corr(scaled_year_norm, rating_score) FILTER (WHERE fit), 0) AS c1,
         coalesce(corr(scaled_rating_count_pos, rating_score) FILTER (WHERE fit), 0) AS c2
  FROM (SELECT *, split = 'train' AND NOT (CAST(rating_score AS VARCHAR) = 'nan') AS fit FROM std)
),
fit AS (
  SELECT ybar AS intercept,
         CASE WHEN s = 0 THEN 0.0 ELSE s * sqrt(n / (n - 1.0)) * ((1 + 0.01 / s) * c1 - r * c2)
                                        / ((1 + 0.01 / s) ^ 2 - r ^ 2) END AS coef_year_norm,
         CASE WHEN s = 0 THEN 0.0 ELSE s * sqrt(n / (n - 1.0)) * ((1 + 0.01 / s) * c2 - r * c1)
                                        / ((1 + 0.01 / s) ^ 2 - r ^ 2) END AS coef_rating_count_pos,
         n AS train_rows
  FROM moments
),
pred AS (
  SELECT std.movie_id, std.crawled_at, std.split, std.rating_score,
         intercept + coef_year_norm * scaled_year_norm + coef_rating_count_pos * scaled_rating_count_pos
           AS prediction
  FROM std, fit
)
"""

FILM_FEATURES_SQL = FEATURES_SQL + "SELECT movie_id, crawled_at, rating_score, year_norm, rating_count_pos FROM feat"


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every training row, by a hash of its film id."""
    return feature_rows(spark, data_dir).select("movie_id", "crawled_at", "split")


KEYED_TRAIN_TEST_SPLIT_SQL = FEATURES_SQL + "SELECT movie_id, crawled_at, split FROM feat"


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows split about 80/20 by ``randomSplit`` with seed 42."""
    feats = ml.pinned_layout(film_features(spark, data_dir))
    return ml.random_split(feats, (0.8, 0.2), 42)


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over the training split."""
    return ml.scaling_stats(ml.fit_rows(feature_rows(spark, data_dir)))


FEATURE_SCALING_STATS_SQL = FEATURES_SQL + """
SELECT 'year_norm' AS feature, m1 AS mean, s1 AS stddev FROM stats
UNION ALL SELECT 'rating_count_pos', m2, s2 FROM stats
"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both features of every training row scaled with the training statistics."""
    feats = feature_rows(spark, data_dir)
    scaled = ml.standardize(feats, ml.fit_rows(feats))
    return scaled.select("movie_id", "crawled_at", "split", "rating_score", "scaled_year_norm", "scaled_rating_count_pos")


STANDARDIZED_FEATURES_SQL = FEATURES_SQL + "SELECT * FROM std"


def _fit_linear(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    feats = feature_rows(spark, data_dir)
    model = ml.fit(ml.fit_rows(feats), ml.ridge(0.01, 50))
    return model, feats


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of score on the two scaled features, penalty 0.01."""
    model, _ = _fit_linear(spark, data_dir)
    return ml.linear_parameters(spark, model)


LINEAR_MODEL_FIT_SQL = FEATURES_SQL + "SELECT * FROM fit"


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge predictions for the held-out rows."""
    model, feats = _fit_linear(spark, data_dir)
    return ml.predict(model, feats.where(F.col("split") == "test"), ["movie_id", "crawled_at", "rating_score"])


LINEAR_PREDICTIONS_SQL = FEATURES_SQL + "SELECT movie_id, crawled_at, rating_score, prediction FROM pred WHERE split = 'test'"


def linear_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R squared and MAE of the ridge model on the test split."""
    return ml.regression_metrics(linear_predictions(spark, data_dir))


LINEAR_MODEL_METRICS_SQL = FEATURES_SQL + """,
t AS (SELECT rating_score - prediction AS e, rating_score AS y FROM pred
      WHERE split = 'test' AND NOT (CAST(rating_score AS VARCHAR) = 'nan'))
SELECT sqrt(avg(e * e)) AS rmse,
       CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
       avg(abs(e)) AS mae, count(*) AS test_rows
FROM t
"""


def forest_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 50-tree, depth-10 regression forest on the scaled features, seed 42."""
    train = ml.pinned_layout(ml.fit_rows(feature_rows(spark, data_dir))).persist()
    try:
        n = train.count()
        model = ml.fit(train, ml.forest(50, 10, 42))
        return ml.forest_summary(spark, model, n)
    finally:
        train.unpersist()


def predict_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge estimates for raw rows that lack a score."""
    model, _ = _fit_linear(spark, data_dir)
    films = read_films(spark, data_dir)
    rows = films.where(is_missing("rating_score") & F.col("rating_count").isNotNull() & (F.col("year") > 1900))
    feats = rows.select(
        "movie_id",
        "crawled_at",
        "year",
        "rating_count",
        normalize_year("year", 1950, 100).alias("year_norm"),
        positive_count("rating_count").alias("rating_count_pos"),
    )
    return ml.predict(model, feats, ["movie_id", "crawled_at", "year", "rating_count"], "predicted_score")


PREDICT_MISSING_SCORES_SQL = FEATURES_SQL + """
SELECT movie_id, crawled_at, year, rating_count,
       intercept
       + coef_year_norm * (CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE ((year - 1950) / 100.0 - m1) / s1 END)
       + coef_rating_count_pos * (CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0
                                       ELSE (CASE WHEN rating_count > 0 THEN rating_count ELSE 1.0 END - m2) / s2 END)
         AS predicted_score
FROM films, stats, fit
WHERE (rating_score IS NULL OR (CAST(rating_score AS VARCHAR) = 'nan')) AND rating_count IS NOT NULL AND year > 1900
"""


def saved_model_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the ridge pipeline (scaling included), reload it in a new session and score every row."""
    model, _ = _fit_linear(spark, data_dir)
    path = model_dir or new_run_dir(spark, "ridge_model")
    model.write().save(path)
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    feats = feature_rows(fresh, data_dir)
    return ml.predict(loaded, feats, ["movie_id", "crawled_at", "split"])


SAVED_MODEL_SCORING_SQL = FEATURES_SQL + "SELECT movie_id, crawled_at, split, prediction FROM pred"


PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def ridge_penalty_search(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Mean error of each ridge penalty over five folds of the training films; saves the model refitted with the best.

    A film's rows share a fold, and scaling is fitted without the fold that is
    predicted.
    """
    fold = F.pmod(F.floor(ml.key_hash("movie_id") / 10000), F.lit(FOLDS)).alias("fold")
    train = ml.fit_rows(feature_rows(spark, data_dir)).select("*", fold).persist()
    try:
        folds = [r.fold for r in train.select("fold").distinct().orderBy("fold").collect()]
        errors = []
        for penalty in PENALTIES:
            models = {k: ml.fit(train.where(F.col("fold") != k), ml.ridge(penalty)) for k in folds}
            tested = [ml.predict(m, train.where(F.col("fold") == k), [ml.LABEL]) for k, m in models.items()]
            errors.append(sum(ml.regression_metrics(t).first().rmse for t in tested) / len(folds))
        best = errors.index(min(errors))
        ml.fit(train, ml.ridge(PENALTIES[best])).write().save(model_dir or new_run_dir(spark, "ridge_model"))
    finally:
        train.unpersist()
    rows = [(p, len(folds), e, i == best) for i, (p, e) in enumerate(zip(PENALTIES, errors, strict=True))]
    return spark.createDataFrame(rows, "penalty double, folds int, mean_rmse double, chosen boolean")


def genre_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the ridge model without and with one feature for each genre.

    Features that are constant in the training rows are left out.
    """
    rows = ml.film_features(cleaning.training_rows(read_films(spark, data_dir)), ["genres"])
    flagged, flags = genres.genre_flags(ml.with_key_split(rows), read_genre_names(spark, data_dir))
    flagged = flagged.drop("genres").persist()
    try:
        train, test = ml.fit_rows(flagged), flagged.where(F.col("split") == "test")
        out = []
        for name, cols in (("base", ml.FEATURES), ("with_genres", (*ml.FEATURES, *flags))):
            used = ml.varying(train, cols)
            # Constant features get no weight, so they can stand in where nothing varies.
            model = ml.fit(train, ml.ridge(), used or cols)
            m = ml.regression_metrics(ml.predict(model, test, [ml.LABEL])).first()
            out.append((name, len(used), m.rmse, m.r2, m.mae))
    finally:
        flagged.unpersist()
    return spark.createDataFrame(out, "model string, features int, rmse double, r2 double, mae double")


def rating_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit forest and ridge on one keyed split of the catalogue and compare their test metrics."""
    return compare_models(spark, read_films(spark, data_dir))


def compare_models(spark: SparkSession, films: DataFrame) -> DataFrame:
    """Test metrics of a forest and a ridge model fitted on the same training rows of ``films``.

    Training rows are selected from the raw catalogue, scaled with training
    statistics inside each pipeline, and kept in memory while both models fit.
    """
    feats = ml.with_key_split(ml.film_features(cleaning.training_rows(films))).where(~F.isnan("rating_score"))
    train = ml.pinned_layout(feats.where(F.col("split") == "train")).persist()
    test = feats.where(F.col("split") == "test").persist()
    try:
        train_rows, test_rows = train.count(), test.count()
        out = []
        for name, estimator in (("random_forest", ml.forest(50, 10, 42)), ("linear_regression", ml.ridge(0.01, 50))):
            model, seconds = ml.timed_fit(train, estimator)
            pred = ml.predict(model, test, ["rating_score"])
            m = ml.regression_metrics(pred).first()
            out.append((name, train_rows, test_rows, m.rmse, m.r2, m.mae, float(seconds)))
    finally:
        train.unpersist()
        test.unpersist()
    schema = T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("r2", T.DoubleType()),
            T.StructField("mae", T.DoubleType()),
            T.StructField("train_seconds", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)
