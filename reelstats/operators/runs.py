"""Runs of crawls that follow each other within a time limit, kept current while events arrive in any order.

A run is known by its first and last crawl, its number of events and their
sources.  Runs merge: a late crawl extends a run, starts one or joins two.  So a
film's history is kept as its runs, and new events touch only those near them.
Short limits give bursts of crawls, long ones the times of silence between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import utc_date

#: Microseconds.  Crawls less than half an hour apart are one burst; a silence is longer than 30 days.
BURST, SILENCE = 30 * 60 * 1_000_000 - 1, 30 * 86_400 * 1_000_000
COLUMNS = ["movie_id", "first_at", "last_at", "events", "sources"]


def merged(runs: DataFrame, limit: int, *within: str) -> DataFrame:
    """``runs`` with those of a film joined that lie at most ``limit`` microseconds apart, for each value of ``within``."""
    by_film = Window.partitionBy("movie_id", *within).orderBy("first_at", "last_at")
    before = F.max("last_at").over(by_film.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_at") - F.unix_micros(before) > limit
    rows = runs.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(by_film.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("movie_id", *within, "_run").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
    ).drop("_run")


def runs_of(events: DataFrame, limit: int) -> DataFrame:
    """The runs of distinct crawl ``events``.

    They are joined within each day first, so a film with very many events is
    never put in order as a whole; days have few runs left.
    """
    one = events.groupBy("movie_id", "crawled_at").agg(F.count("*").alias("events"), F.collect_set("source").alias("sources"))
    pieces = one.select("movie_id", F.col("crawled_at").alias("first_at"), F.col("crawled_at").alias("last_at"), "events", "sources")
    return merged(merged(pieces.withColumn("day", utc_date("first_at")), limit, "day"), limit).select(*COLUMNS)


def updated(stored: DataFrame, new: DataFrame, limit: int) -> DataFrame:
    """Rows to write to the ``stored`` runs, keyed by film and ``first_at``, when ``new`` ones arrive.

    Stored runs out of reach of a film's new ones are left alone.  A run that
    became part of an earlier one is written with no events.
    """
    reach = new.groupBy("movie_id").agg(F.min("first_at").alias("_low"), F.max("last_at").alias("_high"))
    low, high = F.unix_micros("_low") - limit, F.unix_micros("_high") + limit
    near = stored.join(reach, "movie_id").where((F.unix_micros("last_at") >= low) & (F.unix_micros("first_at") <= high)).select(*COLUMNS)
    joined = merged(near.unionByName(new), limit).select(*COLUMNS)
    gone = near.join(joined, ["movie_id", "first_at"], "left_anti").withColumn("events", F.lit(0).cast("long"))
    return joined.unionByName(gone.select(*COLUMNS))


def bursts(runs: DataFrame) -> DataFrame:
    """Runs of two events or more."""
    return runs.where("events > 1").select(
        "movie_id", F.col("first_at").alias("burst_start"), F.col("last_at").alias("burst_end"), "events", F.size("sources").alias("sources")
    )


def silences(runs: DataFrame, limit: int = SILENCE) -> DataFrame:
    """Times after which a film was not crawled for longer than ``limit``, judged at the latest crawl of any film.

    ``alert_at`` is when the limit was reached, ``resumed_at`` the film's next crawl, if any.
    """
    now = runs.select(F.max("last_at")).scalar()
    following = F.lead("first_at").over(Window.partitionBy("movie_id").orderBy("first_at"))
    rows = runs.select("movie_id", F.col("last_at").alias("silent_since"), following.alias("resumed_at"))
    quiet = F.unix_micros(F.coalesce("resumed_at", now)) - F.unix_micros("silent_since") > limit
    alert = F.timestamp_micros(F.unix_micros("silent_since") + limit)
    return rows.where(quiet).select("movie_id", "silent_since", alert.alias("alert_at"), "resumed_at")
