"""Catalogue reports: yearly, decade and genre summaries and rankings.

All reports take the cleaned catalogue (``clean_catalog``) unless noted, so
imputed scores count.  Ties in rankings are broken by ``movie_id`` and then
``crawled_at``; rows equal in both are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import decade_label, first_token, round_half_up, split_tokens
from reelstats.operators.ranking import number_rows, rank_in_group, top_n
from reelstats.operators.relational import filter_not_null, filter_range


def best_first() -> list:
    """Score descending, then movie_id and crawl time ascending."""
    return [F.col("rating_score").desc(), F.col("movie_id").asc(), F.col("crawled_at").asc()]


def yearly_stats(cleaned: DataFrame, after_year: int = 1900) -> DataFrame:
    """Per year after ``after_year``: row count, unrounded mean score, sum of vote counts."""
    return (
        filter_range(cleaned, "year", gt=after_year)
        .groupBy("year")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("rating_score").alias("avg_rating"),
            F.sum("rating_count").alias("total_ratings"),
        )
    )


def recent_years(cleaned: DataFrame, n: int = 10, after_year: int = 1900) -> DataFrame:
    """The ``n`` greatest years of ``yearly_stats`` with the mean rounded to 2 places."""
    stats = yearly_stats(cleaned, after_year).orderBy(F.col("year").desc()).limit(n)
    return stats.select("year", "movie_count", round_half_up("avg_rating", 2).alias("avg_rating"), "total_ratings")


def _decade_rows(cleaned: DataFrame, start: int, stop: int) -> DataFrame:
    return filter_range(cleaned, "year", ge=start, lt=stop).withColumn("decade", decade_label("year"))


def decade_trend(cleaned: DataFrame, start: int = 1950, stop: int = 2026) -> DataFrame:
    """Per decade of ``start <= year < stop``: rows, mean score (2 places), mean votes (0 places)."""
    return (
        _decade_rows(cleaned, start, stop)
        .groupBy("decade")
        .agg(
            F.count("*").alias("movie_count"),
            round_half_up(F.avg("rating_score"), 2).alias("avg_rating"),
            round_half_up(F.avg("rating_count"), 0).cast("double").alias("avg_comment_count"),
        )
    )


def score_quartiles_by_year(cleaned: DataFrame) -> DataFrame:
    """Per release year after 1900: row count and exact score quartiles, interpolated between neighbouring scores.

    Spark counts equal scores in each task first.  Scores have one decimal, so a
    year costs about a hundred counts a task, however many films it has.
    """
    quartiles = F.percentile("rating_score", F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    found = cleaned.where(F.col("year") > 1900).groupBy("year").agg(F.count("*").alias("movie_count"), quartiles.alias("_q"))
    return found.select("year", "movie_count", *[F.col("_q")[k].alias(c) for k, c in enumerate(("p25", "p50", "p75"))])


def runtime_by_decade(cleaned: DataFrame, start: int = 1950, stop: int = 2026) -> DataFrame:
    """Per decade of ``start <= year < stop``: rows with a running time of a minute or more, its mean and median.

    The median is exact without sorting a
    decade's rows in one task: rows are first counted per (decade, minutes),
    an aggregate combined map-side with few groups per decade, and the middle values are read from running counts over that small
    table.  For an even count the median is the mean of the two middle values.
    """
    rows = _decade_rows(cleaned, start, stop).where(F.col("runtime_min") >= 1)
    counts = rows.groupBy("decade", "runtime_min").agg(F.count("*").alias("_n"))
    upto = Window.partitionBy("decade").orderBy("runtime_min").rowsBetween(Window.unboundedPreceding, 0)
    runs = counts.select(
        "decade", "runtime_min", "_n",
        F.sum("_n").over(upto).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("decade")).alias("_all"),
    )
    lo = F.floor((F.col("_all") + 1) / 2)
    hi = F.floor(F.col("_all") / 2) + 1

    def holds(pos):
        return (F.col("_upto") - F.col("_n") < pos) & (pos <= F.col("_upto"))

    return runs.groupBy("decade").agg(
        F.sum("_n").alias("movie_count"),
        (F.sum(F.col("_n") * F.col("runtime_min")) / F.sum("_n")).alias("avg_runtime"),
        ((F.min(F.when(holds(lo), F.col("runtime_min"))) + F.min(F.when(holds(hi), F.col("runtime_min")))) / 2)
        .cast("double")
        .alias("median_runtime"),
    )


def top_rated_popular(cleaned: DataFrame, n: int = 20, votes_above: int = 100_000) -> DataFrame:
    """The ``n`` best scores among rows with more than ``votes_above`` ratings, numbered."""
    popular = filter_range(cleaned, "rating_count", gt=votes_above)
    top = top_n(popular, best_first(), n, "position")
    return top.select(
        F.col("position").cast("int"), "movie_id", "title", "year", "rating_score", "rating_count"
    )


def _genre_rows(cleaned: DataFrame, votes_above: int | None) -> DataFrame:
    rows = filter_not_null(cleaned, ["genres"])
    if votes_above is not None:
        rows = filter_range(rows, "rating_count", gt=votes_above)
    return rows.withColumn("main_genre", first_token("genres"))


def top_per_genre(cleaned: DataFrame, n: int = 5, votes_above: int = 5000) -> DataFrame:
    """The ``n`` best rows of each main genre (first ``/``-separated token) with enough votes."""
    ranked = rank_in_group(_genre_rows(cleaned, votes_above), ["main_genre"], best_first(), n, "rank")
    return ranked.select("main_genre", F.col("rank").cast("int"), "movie_id", "title", "year", "rating_score")


def genre_rank_all(cleaned: DataFrame, votes_above: int = 5000) -> DataFrame:
    """Every qualifying row of ``top_per_genre`` with its rank in its main genre."""
    rows = _genre_rows(cleaned, votes_above).select("main_genre", "movie_id", "title", "year", "rating_score", "crawled_at")
    ranked = number_rows(rows, best_first(), ["main_genre"], "rank")
    return ranked.select("main_genre", F.col("rank").cast("int"), "movie_id", "title", "year", "rating_score")


def films_by_score(cleaned: DataFrame) -> DataFrame:
    """The whole cleaned catalogue in one global order by score, numbered 1..N."""
    rows = cleaned.select("movie_id", "title", "year", "rating_score", "rating_count", "crawled_at")
    ranked = number_rows(rows, best_first(), (), "position")
    return ranked.select("position", "movie_id", "title", "year", "rating_score", "rating_count")


def main_genre_counts(cleaned: DataFrame) -> DataFrame:
    """Rows and unrounded mean score per main genre."""
    return (
        _genre_rows(cleaned, None)
        .groupBy("main_genre")
        .agg(F.count("*").alias("movie_count"), F.avg("rating_score").alias("avg_rating"))
    )


def yearly_genre_stats(cleaned: DataFrame, after_year: int = 1900) -> DataFrame:
    """Per (year after ``after_year``, main genre): rows, mean score, total votes."""
    return (
        _genre_rows(cleaned, None)
        .where(F.col("year") > after_year)
        .groupBy("year", "main_genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("rating_score").alias("avg_rating"),
            F.sum("rating_count").alias("total_ratings"),
        )
    )


def decade_genre_trend(cleaned: DataFrame, start: int = 1950, stop: int = 2026) -> DataFrame:
    """Per (decade, main genre): rows and mean score rounded to 2 places."""
    rows = _decade_rows(_genre_rows(cleaned, None), start, stop)
    return rows.groupBy("decade", "main_genre").agg(
        F.count("*").alias("movie_count"), round_half_up(F.avg("rating_score"), 2).alias("avg_rating")
    )


def top_rated_per_decade(
    cleaned: DataFrame, n: int = 10, votes_above: int = 100_000, start: int = 1950, stop: int = 2026
) -> DataFrame:
    """The ``n`` best popular rows of each decade."""
    rows = _decade_rows(cleaned, start, stop).where(F.col("rating_count") > votes_above)
    ranked = rank_in_group(rows, ["decade"], best_first(), n, "rank")
    return ranked.select("decade", F.col("rank").cast("int"), "movie_id", "title", "year", "rating_score")


def region_stats(cleaned: DataFrame, sep: str = "/") -> DataFrame:
    """Per production region: member rows, mean score, total votes.

    A row counts once for each distinct trimmed region it lists.
    """
    rows = cleaned.where(F.col("regions").isNotNull()).select(
        F.explode(F.array_distinct(split_tokens("regions", sep))).alias("region"), "rating_score", "rating_count"
    )
    return rows.groupBy("region").agg(
        F.count("*").alias("movie_count"),
        F.avg("rating_score").alias("avg_rating"),
        F.sum("rating_count").alias("total_ratings"),
    )
