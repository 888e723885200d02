"""Crawl-event operators over ``film_snapshots``.

Redelivered events are identical rows with the same ``snapshot_id``; every
operator first keeps one row per event (a shuffle on ``snapshot_id``, which
spreads evenly).  One film can own a large share of all events, so per-film
results are aggregates (map-side partial aggregation collapses a hot film in
every task) and the one per-event ordering, ``score_change_events``, runs its
window over (film, hour) buckets instead of whole films.

"First" and "last" follow ``(crawled_at, snapshot_id)``; arrival order never
matters.  They are taken as the min or max of a struct whose leading fields
are the ordering keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import is_missing, round_half_up, utc_date
from reelstats.operators.ranking import rank_in_group

MICROS = 1_000_000


def dedup_events(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id`` with its values unchanged."""
    return snapshots.dropDuplicates(["snapshot_id"])


def _ordered(value: str, cond=None):
    s = F.struct("crawled_at", "snapshot_id", F.col(value).alias("v"))
    return s if cond is None else F.when(cond, s)


def film_score_aggs() -> list[Column]:
    """Per-film aggregates of deduplicated events, read back by ``film_score_columns``.

    Each is a plain count, min or max, so Spark combines them map-side and a
    streaming aggregation keeps one small state row per film.
    """
    scored = ~is_missing("rating_score")
    counted = F.col("rating_count").isNotNull()
    return [
        F.count("*").alias("snapshots"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.max(_ordered("rating_score", scored)).alias("_s"),
        F.max(_ordered("rating_count", counted)).alias("_c"),
    ]


def film_score_columns() -> list[Column]:
    """The ``latest_film_scores`` columns from the aggregates of ``film_score_aggs``."""
    return [
        F.col("movie_id"),
        F.col("snapshots"),
        F.col("first_crawled_at"),
        F.col("last_crawled_at"),
        F.col("_s.v").alias("latest_score"),
        F.col("_s.crawled_at").alias("latest_score_at"),
        F.col("_c.v").alias("latest_count"),
        F.col("_c.crawled_at").alias("latest_count_at"),
    ]


def latest_film_scores(events: DataFrame) -> DataFrame:
    """Per film: events, first and last crawl, newest present score and vote count with their times."""
    per_film = dedup_events(events).groupBy("movie_id").agg(*film_score_aggs())
    return per_film.select(*film_score_columns())


def daily_score_history(events: DataFrame) -> DataFrame:
    """Per (film, UTC day): events, last present score, least and greatest vote count."""
    ev = dedup_events(events).withColumn("day", utc_date("crawled_at"))
    daily = ev.groupBy("movie_id", "day").agg(
        F.count("*").alias("snapshots"),
        F.max(_ordered("rating_score", ~is_missing("rating_score"))).alias("_s"),
        F.min("rating_count").alias("min_count"),
        F.max("rating_count").alias("max_count"),
    )
    return daily.select("movie_id", "day", "snapshots", F.col("_s.v").alias("last_score"), "min_count", "max_count")


def vote_growth(events: DataFrame) -> DataFrame:
    """Per film: vote count at the first and last crawl that saw one, and the change."""
    # Copies of an event change neither the first nor the last value.
    ev = events.where(F.col("rating_count").isNotNull())
    per_film = ev.groupBy("movie_id").agg(
        F.min(_ordered("rating_count")).alias("_f"), F.max(_ordered("rating_count")).alias("_l")
    )
    return per_film.select(
        "movie_id",
        F.col("_f.crawled_at").alias("first_at"),
        F.col("_f.v").alias("first_count"),
        F.col("_l.crawled_at").alias("last_at"),
        F.col("_l.v").alias("last_count"),
        (F.col("_l.v") - F.col("_f.v")).alias("growth"),
    )


def score_movers(events: DataFrame, min_change: float = 0.5) -> DataFrame:
    """Films whose first and last present scores differ by at least ``min_change`` (rounded to 0.1)."""
    # Copies of an event change neither the first nor the last one.
    ev = events.where(~is_missing("rating_score"))
    per_film = ev.groupBy("movie_id").agg(
        F.min(_ordered("rating_score")).alias("_f"),
        F.max(_ordered("rating_score")).alias("_l"),
    )
    out = per_film.where(F.col("_f.snapshot_id") != F.col("_l.snapshot_id")).select(
        "movie_id",
        F.col("_f.v").alias("first_score"),
        F.col("_l.v").alias("last_score"),
        round_half_up(F.col("_l.v") - F.col("_f.v"), 1).alias("change"),
    )
    return out.where(F.abs("change") >= min_change)


def crawl_counts(events: DataFrame) -> DataFrame:
    """Distinct events per film."""
    return dedup_events(events).groupBy("movie_id").agg(F.count("*").alias("snapshots"))


def most_crawled_films(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` films with most events, ranked by events then id."""
    order = [F.col("snapshots").desc(), F.col("movie_id").asc()]
    top = crawl_counts(events).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_id", "snapshots")


def late_arrival_report(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per crawl day: events, late ones, ones with skewed clocks, and the longest delay in seconds."""
    ev = dedup_events(events).select(
        utc_date("crawled_at").alias("day"),
        (F.unix_micros("ingested_at") - F.unix_micros("crawled_at")).alias("_delay"),
    )
    daily = ev.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("_delay") > late_after_seconds * MICROS).alias("late_events"),
        F.count_if(F.col("_delay") < 0).alias("skewed_events"),
        F.max("_delay").alias("_max"),
    )
    return daily.select(
        "day", "events", "late_events", "skewed_events",
        F.floor(F.col("_max") / F.lit(MICROS)).cast("bigint").alias("max_delay_seconds"),
    )


def channel_stats(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per crawler channel (``source``): distinct events, redelivered copies, films, late, clock-skewed and unscored events.

    Three aggregates and no join: copies collapse per ``snapshot_id`` (a
    balanced key), events then per (channel, film), whose partial aggregation
    turns a film with a huge share of events into one row per task, and last
    per channel.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("crawled_at")
    per_event = events.groupBy("snapshot_id").agg(
        F.count("*").alias("_copies"),
        F.any_value("source").alias("source"),
        F.any_value("movie_id").alias("movie_id"),
        F.any_value(delay).alias("_delay"),
        F.any_value(is_missing("rating_score")).alias("_unscored"),
    )
    per_film = per_event.groupBy("source", "movie_id").agg(
        F.count("*").alias("events"),
        F.sum(F.col("_copies") - 1).alias("redelivered"),
        F.count_if(F.col("_delay") > late_after_seconds * MICROS).alias("late_events"),
        F.count_if(F.col("_delay") < 0).alias("skewed_events"),
        F.count_if("_unscored").alias("unscored_events"),
    )
    return per_film.groupBy("source").agg(
        F.sum("events").alias("events"),
        F.sum("redelivered").alias("redelivered"),
        F.count("*").alias("films"),
        F.sum("late_events").alias("late_events"),
        F.sum("skewed_events").alias("skewed_events"),
        F.sum("unscored_events").alias("unscored_events"),
    )


def score_volatility(events: DataFrame, min_scored: int = 10) -> DataFrame:
    """Films with at least ``min_scored`` scored crawls: mean, sample standard deviation, least and greatest score.

    Every statistic is a mergeable aggregate, combined map-side, so a film
    with a huge share of events costs one partial row per task.
    """
    scored = dedup_events(events).where(~is_missing("rating_score"))
    stats = scored.groupBy("movie_id").agg(
        F.count("*").alias("scored_crawls"),
        F.avg("rating_score").alias("mean_score"),
        F.stddev_samp("rating_score").alias("stddev_score"),
        F.min("rating_score").alias("min_score"),
        F.max("rating_score").alias("max_score"),
    )
    return stats.where(F.col("scored_crawls") >= min_scored).withColumn(
        "score_range", round_half_up(F.col("max_score") - F.col("min_score"), 1)
    )


def source_disagreement(events: DataFrame) -> DataFrame:
    """(Film, UTC day) pairs on which crawler channels ended the day on different scores.

    Each channel's score of the day is its last present score that day; pairs
    whose lowest and highest channel score differ (by 0.1 or more) are kept,
    with the number of channels and the spread.  Both steps are aggregates
    combined map-side.
    """
    # Copies of an event change neither its day's last score nor the extremes.
    scored = events.where(~is_missing("rating_score")).withColumn("day", utc_date("crawled_at"))
    per_channel = scored.groupBy("movie_id", "day", "source").agg(F.max(_ordered("rating_score")).alias("_s"))
    per_day = per_channel.groupBy("movie_id", "day").agg(
        F.count("*").alias("channels"),
        F.min("_s.v").alias("low_score"),
        F.max("_s.v").alias("high_score"),
    )
    spread = round_half_up(F.col("high_score") - F.col("low_score"), 1)
    return per_day.withColumn("spread", spread).where(F.col("spread") > 0)


def snapshot_orphans(events: DataFrame, films: DataFrame) -> DataFrame:
    """Films with events but no catalogue row.

    Events are reduced to one row per film before the anti-join, so a film with
    a huge number of events costs one row in the join.
    """
    per_film = dedup_events(events).groupBy("movie_id").agg(
        F.count("*").alias("snapshots"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
    )
    known = films.select("movie_id").distinct()
    return per_film.join(known, "movie_id", "left_anti")


def score_change_events(events: DataFrame) -> DataFrame:
    """Every present-score event whose score differs from the film's previous present score.

    The previous score comes from a ``lag`` over (film, UTC hour) buckets; the
    first event of a bucket takes the last score of the film's previous
    non-empty bucket, found on the much smaller per-bucket table.  A film's
    history is therefore never sorted in a single task.
    """
    ev = (
        dedup_events(events)
        .where(~is_missing("rating_score"))
        .select("snapshot_id", "movie_id", "crawled_at", "rating_score", F.date_trunc("hour", "crawled_at").alias("_hour"))
    )
    in_bucket = Window.partitionBy("movie_id", "_hour").orderBy("crawled_at", "snapshot_id")
    with_prev = ev.withColumn("_prev", F.lag("rating_score").over(in_bucket))
    buckets = ev.groupBy("movie_id", "_hour").agg(F.max(_ordered("rating_score")).alias("_last"))
    by_film = Window.partitionBy("movie_id").orderBy("_hour")
    carry = buckets.select("movie_id", "_hour", F.lag(F.col("_last.v")).over(by_film).alias("_carry"))
    joined = with_prev.join(carry, ["movie_id", "_hour"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.where(prev.isNotNull()).select(
        "snapshot_id", "movie_id", "crawled_at", prev.alias("prev_score"), "rating_score",
        round_half_up(F.col("rating_score") - prev, 1).alias("delta"),
    )
    return out.where(F.col("delta") != 0)


def crawl_gaps(events: DataFrame) -> DataFrame:
    """Every distinct crawl event with the seconds since the film's previous crawl, NULL for a film's first.

    Events are ordered by ``(crawled_at, snapshot_id)``.  The previous crawl
    comes from a ``lag`` over (film, UTC hour) buckets; the first event of a
    bucket takes the latest crawl of the film's previous non-empty bucket,
    found on the per-bucket table (at most one row per film and hour).  A
    film's history is never sorted in a single task.
    """
    hour = F.date_trunc("hour", "crawled_at").alias("_hour")
    in_bucket = Window.partitionBy("movie_id", "_hour").orderBy("crawled_at", "snapshot_id")
    distinct = dedup_events(events).select("snapshot_id", "movie_id", "crawled_at", hour)
    with_prev = distinct.withColumn("_prev", F.lag("crawled_at").over(in_bucket))
    # Copies of an event do not change a bucket's latest crawl.
    buckets = events.groupBy("movie_id", hour).agg(F.max("crawled_at").alias("_last"))
    by_film = Window.partitionBy("movie_id").orderBy("_hour")
    carry = buckets.select("movie_id", "_hour", F.lag("_last").over(by_film).alias("_carry"))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap = (F.unix_micros("crawled_at") - F.unix_micros(prev)) / F.lit(float(MICROS))
    joined = with_prev.join(carry, ["movie_id", "_hour"], "left")
    return joined.select("snapshot_id", "movie_id", "crawled_at", gap.alias("gap_seconds"))


def crawl_gap_stats(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per film: distinct crawls, first and last crawl, and the mean, longest and median gap in seconds.

    Count, extremes and the mean gap ((last - first) / (crawls - 1)) are
    exact.  The median gap is ``percentile_approx`` at ``accuracy``: its rank
    is off by at most crawls / ``accuracy``, and being a mergeable sketch it is
    combined map-side, so the film that owns a large share of all events is
    never gathered in one task.  Films crawled once have NULL gaps.
    """
    films = crawl_gaps(events).groupBy("movie_id").agg(
        F.count("*").alias("crawls"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.max("gap_seconds").alias("max_gap_seconds"),
        F.percentile_approx("gap_seconds", 0.5, accuracy).alias("median_gap_seconds"),
    )
    span_seconds = (F.unix_micros("last_crawled_at") - F.unix_micros("first_crawled_at")) / F.lit(float(MICROS))
    mean_gap = F.when(F.col("crawls") > 1, span_seconds / (F.col("crawls") - 1))
    return films.select(
        "movie_id", "crawls", "first_crawled_at", "last_crawled_at",
        mean_gap.alias("mean_gap_seconds"), "max_gap_seconds", "median_gap_seconds",
    )


def refresh_catalog(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace score and vote count of current catalogue rows by newer crawl observations.

    ``base`` has one row per film, ``latest`` is ``latest_film_scores``.  A value
    is replaced only when the observation is strictly newer than the row's own
    crawl; films without events keep their values, events of unknown films are
    ignored.
    """
    obs = latest.select("movie_id", "latest_score", "latest_score_at", "latest_count", "latest_count_at")
    joined = base.join(obs, "movie_id", "left")
    score_new = F.coalesce(F.col("latest_score_at") > F.col("crawled_at"), F.lit(False))
    count_new = F.coalesce(F.col("latest_count_at") > F.col("crawled_at"), F.lit(False))
    cols = []
    for c in base.columns:
        if c == "rating_score":
            cols.append(F.when(score_new, F.col("latest_score")).otherwise(F.col(c)).alias(c))
        elif c == "rating_count":
            cols.append(F.when(count_new, F.col("latest_count")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, score_new.alias("score_refreshed"), count_new.alias("count_refreshed"))


def weekly_trending(events: DataFrame, n: int = 10) -> DataFrame:
    """Per week from Monday (UTC), the ``n`` films whose vote count grew most since the week directly before.

    A film's count for a week is that of its last event with a vote count.
    Events shrink to one row per film and week before any window sees them.
    """
    day = utc_date("crawled_at")
    counted = events.where(F.col("rating_count").isNotNull())
    weekly = counted.groupBy("movie_id", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.max(_ordered("rating_count")).getField("v").alias("vote_count")
    )
    by_film = Window.partitionBy("movie_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "vote_count")).over(by_film)
    gains = weekly.withColumn("_before", before).where(F.date_add("_before.week_start", 7) == F.col("week_start"))
    gains = gains.withColumn("gain", F.col("vote_count") - F.col("_before.vote_count")).where(F.col("gain") > 0)
    chart = rank_in_group(gains, ["week_start"], [F.col("gain").desc(), F.col("movie_id")], n)
    return chart.select("week_start", F.col("rank").cast("int"), "movie_id", "vote_count", "gain")


def last_seen_scores(films: DataFrame, events: DataFrame) -> DataFrame:
    """Every catalogue crawl with the last scored event of its film up to that moment, and the gap between the scores.

    Crawls and events are put in order within (film, UTC hour) buckets.  Where a
    bucket holds no earlier event, the last one of the film's earlier buckets
    counts, found on the table of buckets; a film's history is never sorted in
    one task.
    """
    hour = F.date_trunc("hour", "crawled_at").alias("_hour")
    score = F.when(~F.isnan("rating_score"), F.col("rating_score"))
    event = _ordered("rating_score")
    crawls = films.dropDuplicates(["movie_id", "crawled_at"]).select(
        "movie_id", "crawled_at", hour, score.alias("catalog_score"), F.lit(True).alias("_crawl")
    )
    seen = events.where(~is_missing("rating_score")).select(
        "movie_id", "crawled_at", hour, F.lit(False).alias("_crawl"), event.alias("_event")
    )
    rows = crawls.unionByName(seen, allowMissingColumns=True)
    # Events of the same instant come before the crawl.
    in_bucket = Window.partitionBy("movie_id", "_hour").orderBy("crawled_at", "_crawl", "_event.snapshot_id")
    up_to_now = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_found", F.last("_event", ignorenulls=True).over(up_to_now)).where("_crawl")
    earlier = Window.partitionBy("movie_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("movie_id", "_hour").agg(F.max("_event").alias("_last"))
    carry = buckets.select("movie_id", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    matched = found.join(carry, ["movie_id", "_hour"]).withColumn("_match", F.coalesce("_found", "_carry"))
    return matched.select(
        "movie_id",
        "crawled_at",
        "catalog_score",
        F.col("_match.snapshot_id").alias("event_id"),
        F.col("_match.crawled_at").alias("event_at"),
        F.col("_match.v").alias("event_score"),
        round_half_up(F.col("catalog_score") - F.col("_match.v"), 1).alias("score_gap"),
    )


def next_seen_scores(cases: DataFrame, events: DataFrame) -> DataFrame:
    """``cases`` (``movie_id, crawled_at`` and more) with the first score that an event of the film showed later; others are left out.

    A case meets the events of its own day.  If none is later, the first scored
    event of the film's next such day counts, found on a table of days, so a film's
    events are never gathered as a whole.
    """
    seen = events.where(~is_missing("rating_score")).select("movie_id", utc_date("crawled_at").alias("_day"), _ordered("rating_score").alias("_event"))
    rows = cases.withColumn("_day", utc_date("crawled_at"))
    first = seen.groupBy("movie_id", "_day").agg(F.min("_event").alias("_first"))
    days = first.unionByName(rows.select("movie_id", "_day"), allowMissingColumns=True).groupBy("movie_id", "_day").agg(F.min("_first").alias("_first"))
    later = Window.partitionBy("movie_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    next_day = days.select("movie_id", "_day", F.first("_first", ignorenulls=True).over(later).alias("_next"))
    met = rows.select("movie_id", "_day", "crawled_at").join(seen, ["movie_id", "_day"]).where(F.col("_event.crawled_at") > F.col("crawled_at"))
    same_day = met.groupBy("movie_id", "crawled_at").agg(F.min("_event").alias("_same"))
    found = rows.join(next_day, ["movie_id", "_day"], "left").join(same_day, ["movie_id", "crawled_at"], "left")
    true = F.coalesce("_same", "_next")
    return found.where(true.isNotNull()).withColumn("true_score", true.getField("v")).drop("_day", "_next", "_same")
