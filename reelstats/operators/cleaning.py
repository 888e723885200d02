"""Cleaning of the raw catalogue.

The analysis job fills missing scores with the **global** mean score, taken over
every raw row before any row is dropped, and then drops rows without a synopsis.
The training job cleans differently (see ``training_rows``): it never sees
imputed labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import is_missing
from reelstats.operators.relational import filter_not_null, filter_null, filter_range
from reelstats.sources.tables import CATALOG_COLUMNS


def score_mean(films: DataFrame, col: str = "rating_score") -> DataFrame:
    """One row ``(mean_score, scored_rows)`` over rows whose score is neither NULL nor NaN."""
    present = ~is_missing(col)
    return films.agg(
        F.avg(F.when(present, F.col(col))).alias("mean_score"),
        F.count_if(present).alias("scored_rows"),
    )


def mean_value(films: DataFrame, col: str = "rating_score") -> Column:
    """The global mean of present scores as a scalar-subquery column.

    Spark evaluates it once per query, as a small aggregate with map-side partial
    sums, and uses the value as a constant; no join is needed.
    """
    return films.select(F.avg(F.when(~is_missing(col), F.col(col)))).scalar()


def impute_mean(df: DataFrame, col: str = "rating_score", source: DataFrame | None = None) -> DataFrame:
    """Replace NULL or NaN in ``col`` by the global mean of ``source`` (default ``df``).

    If the mean is NULL (no present value) the missing values stay NULL.
    """
    mean = mean_value(source if source is not None else df, col)
    return df.withColumn(col, F.when(is_missing(col), mean).otherwise(F.col(col)))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column has a value: not NULL, and not NaN in numeric columns; empty and blank strings stay."""
    kept = filter_not_null(df, cols)
    for c in cols:
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            kept = kept.where(~F.isnan(c))
    return kept


def clean_catalog(films: DataFrame) -> DataFrame:
    """Impute scores with the global mean of all raw rows, then drop rows with NULL summary."""
    return drop_missing(impute_mean(films, "rating_score"), ["summary"])


def missing_score_rows(films: DataFrame) -> DataFrame:
    """Rows whose score is NULL (NaN is a value here, not missing)."""
    return filter_null(films, "rating_score")


def exact_duplicates(films: DataFrame) -> DataFrame:
    """``(movie_id, crawled_at, copies)`` for every crawl stored more than once."""
    return (
        films.groupBy("movie_id", "crawled_at")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latest_record(films: DataFrame, key: str = "movie_id", order: str = "crawled_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, values unchanged.

    An aggregate, not a window: partial aggregation on the map side keeps a film
    crawled very often from landing whole in one task.
    """
    cols = [c for c in films.columns]
    latest = films.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select("_row.*")


def training_rows(films: DataFrame, after_year: int = 1900, keep: Sequence[str] = ("movie_id", "crawled_at")) -> DataFrame:
    """Rows usable as training data, from the raw catalogue (never the imputed one).

    Score, vote count, year and genres must be non-NULL and year after
    ``after_year``; a NaN score is not NULL and stays, summary is ignored.
    """
    cols = ["movie_id", "title", "rating_score", "rating_count", "year", "genres", "crawled_at"]
    extra = [c for c in keep if c not in cols]
    complete = filter_not_null(films, ["rating_score", "rating_count", "year", "genres"])
    return filter_range(complete, "year", gt=after_year).select(*cols, *extra)


__all__ = [
    "CATALOG_COLUMNS",
    "clean_catalog",
    "drop_missing",
    "exact_duplicates",
    "impute_mean",
    "latest_record",
    "mean_value",
    "missing_score_rows",
    "score_mean",
    "training_rows",
]
