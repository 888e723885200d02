"""Approximate summaries that stay cheap and mergeable at any scale.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), which
returns values present in the data with a rank error of about
``1 / accuracy``; distinct counts use HyperLogLog++ (``approx_count_distinct``).
Both are partial aggregates, so a hot group is sketched in every task and
the sketches are merged, never gathered as raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import decade_label, utc_date
from reelstats.operators.snapshots import dedup_events

# Rank error of the quantile sketch is about 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def score_quartiles_by_year(cleaned: DataFrame, after_year: int = 1900) -> DataFrame:
    """Per year after ``after_year``: exact rows and approximate score quartiles."""
    rows = cleaned.where(F.col("year") > after_year)
    q = F.percentile_approx("rating_score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_year = rows.groupBy("year").agg(F.count("*").alias("movie_count"), q.alias("_q"))
    return per_year.select(
        "year", "movie_count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def vote_median_by_decade(cleaned: DataFrame, start: int = 1950, stop: int = 2026) -> DataFrame:
    """Per decade: rows with a vote count and their approximate median vote count."""
    rows = cleaned.where(
        (F.col("year") >= start) & (F.col("year") < stop) & F.col("rating_count").isNotNull()
    ).withColumn("decade", decade_label("year"))
    return rows.groupBy("decade").agg(
        F.count("*").alias("counted_rows"),
        F.percentile_approx("rating_count", 0.5, QUANTILE_ACCURACY).cast("bigint").alias("median_count"),
    )


def distinct_films_by_day(events: DataFrame) -> DataFrame:
    """Per UTC crawl day: exact distinct events and approximate distinct films."""
    ev = dedup_events(events).withColumn("day", utc_date("crawled_at"))
    return ev.groupBy("day").agg(
        F.count("*").alias("events"),
        F.greatest(F.approx_count_distinct("movie_id", DISTINCT_RSD), F.lit(1)).alias("distinct_films"),
    )


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Films holding at least ``share`` of all event rows (copies included).

    Counting per film is an aggregate with map-side combining, so it is exact
    at the cost of one row per film in the shuffle; the threshold comes from a
    scalar subquery over the same counts.
    """
    counts = events.groupBy("movie_id").agg(F.count("*").alias("approx_rows"))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= total * share).select(
        "movie_id", "approx_rows", (F.col("approx_rows") / total).alias("share")
    )


#: Binary logarithm of the number of registers in a stored sketch; estimates then lie within about 2 %.
SKETCH_SIZE = 14


def daily_film_sketches(events: DataFrame) -> DataFrame:
    """One row per UTC crawl day with a sketch of the films crawled on it.  Copies and order of events don't matter."""
    return events.groupBy(utc_date("crawled_at").alias("day")).agg(F.hll_sketch_agg("movie_id", SKETCH_SIZE).alias("films"))


def films_in_period(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """About how many different films were crawled from day ``first`` to day ``last``, both included: one row, ``films``."""
    merged = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("films")), F.lit(0)).alias("films"))


def rolling_films(sketches: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """About how many different films were crawled in the last days up to each day: ``day`` and ``films_<n>d`` for each period.

    Every day from the first to the last one gets a row.  A sketch is sent to
    the days whose periods it lies in, so the work follows the number of days.
    """
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    age = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    sent = sketches.select("day", "films", age).select(F.expr("date_add(day, age)").alias("day"), "age", "films")
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("films")))).alias(f"films_{n}d") for n in periods]
    return calendar.join(sent.groupBy("day").agg(*merged), "day", "left").na.fill(0)
