"""Rating models: features, splits, scaling, MLlib fitting and evaluation.

Models are MLlib ``Pipeline``s of ``VectorAssembler`` -> ``StandardScaler``
(training mean and sample deviation; a constant feature scales to 0) -> a
regressor, fitted on the training split only.  Fitting aggregates on the
executors; only the model parameters come back to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import normalize_year, positive_count

FEATURES = ("year_norm", "rating_count_pos")
LABEL = "rating_score"
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
# The least partitions of the training rows; fixing them fixes what the forest sees.
FIT_PARTITIONS = 8


def film_features(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The two model features, centuries since 1950 and the vote count floored at one, with the ``keep`` columns."""
    return rows.select(
        "movie_id",
        "crawled_at",
        LABEL,
        normalize_year("year", 1950, 100).alias("year_norm"),
        positive_count("rating_count").alias("rating_count_pos"),
        *keep,
    )


def key_hash(key: str, seed: int = SPLIT_SEED) -> Column:
    """The first 8 hex digits of MD5 of ``'<seed>:<key>'`` as a number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_split(key: str = "movie_id", seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' or 'test' from a hash of the key, so every row of a film shares a split.

    The row is training data when ``key_hash`` mod 10000 is below ``train_fraction * 10000``.
    The result depends on neither partitioning nor row order.
    """
    return F.when(F.pmod(key_hash(key, seed), F.lit(10000)) < int(round(train_fraction * 10000)), F.lit("train")).otherwise(F.lit("test"))


def with_key_split(df: DataFrame, key: str = "movie_id") -> DataFrame:
    return df.withColumn("split", key_split(key))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """``randomSplit`` labelled as 'train' and 'test' (depends on the partitioning)."""
    train, test = df.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def fit_rows(features: DataFrame) -> DataFrame:
    """Training rows usable as labels: split 'train' and the score not NaN."""
    return features.where((F.col("split") == "train") & ~F.isnan(LABEL))


def scaling_stats(train: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``(feature, mean, stddev)`` over the training rows; stddev is the sample deviation."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_samp(c).alias(f"_s{i}")]
    row = train.agg(*aggs)
    parts = ", ".join(f"'{c}', `_m{i}`, `_s{i}`" for i, c in enumerate(cols))
    return row.selectExpr(f"stack({len(cols)}, {parts}) as (feature, mean, stddev)")


def standardize(df: DataFrame, train: DataFrame, cols: Sequence[str] = FEATURES, prefix: str = "scaled_") -> DataFrame:
    """Centre and scale ``cols`` with the training rows' mean and sample deviation.

    The statistics are one scalar subquery (a struct), evaluated once per query.
    A zero or NULL deviation scales the feature to 0.
    """
    fields = []
    for i, c in enumerate(cols):
        fields += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    stats = train.select(F.struct(*fields)).scalar()
    out = df
    for i, c in enumerate(cols):
        m, s = stats.getField(f"m{i}"), stats.getField(f"s{i}")
        scaled = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(c) - m) / s)
        out = out.withColumn(f"{prefix}{c}", scaled)
    return out


def pipeline(estimator, cols: Sequence[str] = FEATURES) -> Pipeline:
    """Assembler, scaler and ``estimator`` as one unit."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, estimator])


def ridge(reg_param: float = 0.01, max_iter: int = 50) -> LinearRegression:
    """Linear regression with intercept and L2 penalty (solved by normal equations)."""
    return LinearRegression(featuresCol="scaled_features", labelCol=LABEL, regParam=reg_param, maxIter=max_iter)


def forest(num_trees: int = 50, max_depth: int = 10, seed: int = 42) -> RandomForestRegressor:
    """Regression forest on the scaled features."""
    return RandomForestRegressor(
        featuresCol="scaled_features", labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, seed=seed
    )


def pinned_layout(train: DataFrame, rows_per_partition: int = 500_000) -> DataFrame:
    """Training rows in a partitioning and order that follow from the rows alone, so bootstrap fits repeat."""
    partitions = max(FIT_PARTITIONS, -(-train.count() // rows_per_partition))
    return train.repartition(partitions, "movie_id").sortWithinPartitions("movie_id", "crawled_at", LABEL)


def fit(train: DataFrame, estimator, cols: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit assembler, scaler and ``estimator`` on the training rows only."""
    return pipeline(estimator, cols).fit(train)


def varying(train: DataFrame, cols: Sequence[str]) -> list[str]:
    """Those of ``cols`` that have more than one value in the training rows."""
    row = train.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    return [c for c in cols if row[c]]


def linear_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row: intercept, one coefficient per scaled feature, training rows."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    schema = T.StructType(
        [T.StructField("intercept", T.DoubleType())]
        + [T.StructField(f"coef_{c}", T.DoubleType()) for c in FEATURES]
        + [T.StructField("train_rows", T.LongType())]
    )
    return spark.createDataFrame([(float(lr.intercept), *[float(x) for x in coef], int(lr.summary.numInstances))], schema)


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], name: str = "prediction") -> DataFrame:
    """Model predictions for ``df`` with the ``keep`` columns; not clipped."""
    out = model.transform(df).select(*keep, F.col("prediction").alias(name))
    return out


def regression_metrics(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row ``(rmse, r2, mae, test_rows)`` over rows whose label is not NaN.

    R squared is ``1 - mean(e^2) / var_pop(label)``, NULL when the variance is 0;
    every metric is NULL without rows.
    """
    rows = pred.where(~F.isnan(label))
    e = F.col(label) - F.col(prediction)
    agg = rows.agg(
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("_var"),
        F.count("*").alias("test_rows"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_var") != 0, F.col("_var")))
    return agg.select(F.sqrt("_mse").alias("rmse"), r2.alias("r2"), "mae", "test_rows")


def forest_summary(spark: SparkSession, model: PipelineModel, train_rows: int) -> DataFrame:
    """One row describing a fitted forest."""
    rf = model.stages[-1]
    imp = rf.featureImportances.toArray().tolist()
    row = (
        int(rf.getNumTrees),
        int(max(t.depth for t in rf.trees)),
        int(rf.totalNumNodes),
        int(train_rows),
        *[float(x) for x in imp],
    )
    schema = T.StructType(
        [
            T.StructField("num_trees", T.IntegerType()),
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("total_nodes", T.IntegerType()),
            T.StructField("train_rows", T.LongType()),
        ]
        + [T.StructField(f"importance_{c}", T.DoubleType()) for c in FEATURES]
    )
    return spark.createDataFrame([row], schema)


def timed_fit(train: DataFrame, estimator) -> tuple[PipelineModel, float]:
    start = time.perf_counter()
    model = fit(train, estimator)
    return model, time.perf_counter() - start
