"""Lasting shifts in a film's observed score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelstats.functions.columns import is_missing, utc_date


def score_shifts(events: DataFrame, least: int = 5, tolerance: float = 1e-9) -> DataFrame:
    """For each film, the split of its scored events whose two sides differ most.

    A split weighs the squared difference of the mean scores times ``a * b / (a + b)``
    for sides of ``a`` and ``b`` events, both at least ``least``.  Of equal
    splits the earliest counts; films of one constant score have none.

    Sums before each event come from a parallel prefix scan: days are summed and
    put in order for each film, then events within their day.  So no film's
    events are gathered in one task.  Sums are exact decimals.

    Sums of days already give the split before the first event of each day, so
    only days with more events are joined with their events.
    """
    # Events without a time count as the first of their film, on a day of their own.
    date = F.coalesce(utc_date("crawled_at"), F.lit("0001-01-01").cast("date"))
    film, day = Window.partitionBy("movie_id"), Window.partitionBy("movie_id", "day")
    # One exchange by film and day serves copies, sums of days and events within their day.
    scored = events.where(~is_missing("rating_score")).select("movie_id", "crawled_at", "snapshot_id", "rating_score").repartition("movie_id", date)
    # Copies are found by sorting, which the join with days needs anyway.
    copies = Window.partitionBy("movie_id", "day", "snapshot_id").orderBy("crawled_at")
    scored = scored.withColumn("day", date).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") == 1)
    scored = scored.select("movie_id", "day", "crawled_at", "snapshot_id", F.col("rating_score").cast("decimal(30,15)").alias("score"))
    # The first event of a day stands for it: its time puts days in order.
    days = scored.groupBy("movie_id", "day").agg(F.min("crawled_at").alias("crawled_at"), F.count("*").alias("n"), F.sum("score").alias("s")).drop("day")
    days_before = film.orderBy("crawled_at").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", *[F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(before) for c, before in (("n", "a"), ("s", "left"))])
    days = days.select("*", *[F.sum(c).over(film).alias(f"{c}_all") for c in ("n", "s")])
    days = days.where((F.col("n_all") >= 2 * least) & F.col("movie_id").isNotNull() & F.col("crawled_at").isNotNull())

    def greatest(splits: DataFrame, within: WindowSpec) -> DataFrame:
        return splits.withColumn("most", F.max("weight").over(within)).where(F.col("weight") >= F.col("most") - tolerance)

    def weighed(splits: DataFrame) -> DataFrame:
        sides = splits.withColumn("b", F.col("n_all") - F.col("a")).where(F.least("a", "b") >= least)
        sides = sides.withColumn("m1", F.col("left").cast("double") / F.col("a"))
        sides = sides.withColumn("m2", (F.col("s_all") - F.col("left")).cast("double") / F.col("b"))
        return sides.withColumn("weight", F.pow(F.col("m2") - F.col("m1"), 2) * F.col("a") * F.col("b") / F.col("n_all")).where(F.col("weight") > tolerance)

    in_day = day.orderBy("crawled_at", "snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    busy = days.where(F.col("n") > 1).select("movie_id", date.alias("day"), "n_all", "s_all", F.col("a").alias("n_before"), F.col("left").alias("s_before"))
    a = F.col("n_before") + F.count("*").over(in_day)
    left = F.col("s_before") + F.coalesce(F.sum("score").over(in_day), F.lit(0))
    within_days = scored.join(busy, ["movie_id", "day"]).select("*", a.alias("a"), left.alias("left"))
    # The best between days and the best of each day, of which a film has few, then the best of all.
    columns = ["movie_id", "crawled_at", "a", "b", "m1", "m2", "weight"]
    found = greatest(weighed(days), film).select(columns).union(greatest(weighed(within_days), day).select(columns))
    # The earlier a split, the fewer events are before it.
    first = greatest(found, film).groupBy("movie_id").agg(F.min(F.struct("a", "crawled_at", "b", "m1", "m2")).alias("x"))
    return first.select(
        "movie_id",
        F.col("x.crawled_at").alias("shift_at"),
        F.col("x.a").alias("events_before"),
        F.col("x.b").alias("events_after"),
        F.col("x.m1").alias("mean_before"),
        F.col("x.m2").alias("mean_after"),
        (F.col("x.m2") - F.col("x.m1")).alias("shift"),
    )
