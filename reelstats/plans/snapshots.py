"""Queries over crawl events: dedup, latest values, histories, movers, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import approx, cleaning, shifts, snapshots
from reelstats.plans.catalog import cleaned_catalog
from reelstats.sources.sinks import read_keyed_table, upsert, write_table
from reelstats.sources.tables import read_films, read_snapshots
from reelstats.workspace import new_run_dir

# Reference SQL prefix: one row per event.
DEDUP_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM film_snapshots)
"""


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crawl event."""
    return snapshots.dedup_events(read_snapshots(spark, data_dir))


SNAPSHOT_DEDUP_SQL = DEDUP_EVENTS_SQL + "SELECT * FROM ev"


def latest_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: the newest observed score and vote count by crawl time."""
    return snapshots.latest_film_scores(read_snapshots(spark, data_dir))


LATEST_FILM_SCORES_SQL = DEDUP_EVENTS_SQL + """,
s AS (SELECT movie_id, arg_max(rating_score, (crawled_at, snapshot_id)) AS latest_score,
             max(crawled_at) AS latest_score_at
      FROM ev WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan') GROUP BY movie_id),
c AS (SELECT movie_id, arg_max(rating_count, (crawled_at, snapshot_id)) AS latest_count,
             max(crawled_at) AS latest_count_at
      FROM ev WHERE rating_count IS NOT NULL GROUP BY movie_id),
a AS (SELECT movie_id, count(*) AS snapshots, min(crawled_at) AS first_crawled_at,
             max(crawled_at) AS last_crawled_at FROM ev GROUP BY movie_id)
SELECT a.movie_id, a.snapshots, a.first_crawled_at, a.last_crawled_at,
       s.latest_score, s.latest_score_at, c.latest_count, c.latest_count_at
FROM a LEFT JOIN s USING (movie_id) LEFT JOIN c USING (movie_id)
"""


def daily_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and UTC day: events, last score, vote-count range."""
    return snapshots.daily_score_history(read_snapshots(spark, data_dir))


DAILY_SCORE_HISTORY_SQL = DEDUP_EVENTS_SQL + """
SELECT movie_id, CAST(crawled_at AS DATE) AS day, count(*) AS snapshots,
       arg_max(rating_score, (crawled_at, snapshot_id))
         FILTER (WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan')) AS last_score,
       min(rating_count) AS min_count, max(rating_count) AS max_count
FROM ev GROUP BY 1, 2
"""


def vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: vote count at first and last crawl and the change."""
    return snapshots.vote_growth(read_snapshots(spark, data_dir))


VOTE_GROWTH_SQL = DEDUP_EVENTS_SQL + """
SELECT movie_id, min(crawled_at) AS first_at, arg_min(rating_count, (crawled_at, snapshot_id)) AS first_count,
       max(crawled_at) AS last_at, arg_max(rating_count, (crawled_at, snapshot_id)) AS last_count,
       arg_max(rating_count, (crawled_at, snapshot_id)) - arg_min(rating_count, (crawled_at, snapshot_id)) AS growth
FROM ev WHERE rating_count IS NOT NULL GROUP BY movie_id
"""


def score_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose score moved by at least half a point over the period."""
    return snapshots.score_movers(read_snapshots(spark, data_dir), 0.5)


SCORE_MOVERS_SQL = DEDUP_EVENTS_SQL + """,
m AS (SELECT movie_id, arg_min(rating_score, (crawled_at, snapshot_id)) AS first_score,
             arg_max(rating_score, (crawled_at, snapshot_id)) AS last_score
      FROM ev WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan')
      GROUP BY movie_id HAVING count(*) >= 2)
SELECT movie_id, first_score, last_score, change FROM (
  SELECT *, CAST(ROUND(CAST(last_score - first_score AS DECIMAL(28, 9)), 1) AS DOUBLE) AS change FROM m)
WHERE abs(change) >= 0.5
"""


def most_crawled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty films crawled most often."""
    return snapshots.most_crawled_films(read_snapshots(spark, data_dir), 20)


MOST_CRAWLED_FILMS_SQL = DEDUP_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank, movie_id,
       count(*) AS snapshots
FROM ev GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 20
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl day: late and clock-skewed events and the longest delay."""
    return snapshots.late_arrival_report(read_snapshots(spark, data_dir), 3600)


LATE_ARRIVAL_REPORT_SQL = DEDUP_EVENTS_SQL + """,
d AS (SELECT CAST(crawled_at AS DATE) AS day, epoch_us(ingested_at) - epoch_us(crawled_at) AS delay FROM ev)
SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 3600000000) AS late_events,
       count(*) FILTER (WHERE delay < 0) AS skewed_events,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""


def crawl_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each crawler channel: distinct events, redelivered copies, films, late (over an hour), skewed and unscored events."""
    return snapshots.channel_stats(read_snapshots(spark, data_dir), 3600)


CRAWL_CHANNEL_STATS_SQL = DEDUP_EVENTS_SQL + """,
raw AS (SELECT source, count(*) AS n FROM film_snapshots GROUP BY source),
per AS (
  SELECT source, count(*) AS events, count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS films,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(crawled_at) > 3600000000) AS late_events,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(crawled_at) < 0) AS skewed_events,
         count(*) FILTER (WHERE rating_score IS NULL OR CAST(rating_score AS VARCHAR) = 'nan') AS unscored_events
  FROM ev GROUP BY source
)
SELECT per.source, per.events, raw.n - per.events AS redelivered, per.films,
       per.late_events, per.skewed_events, per.unscored_events
FROM per JOIN raw ON per.source IS NOT DISTINCT FROM raw.source
"""


def score_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with ten or more scored crawls and how much their observed score moves, to flag unstable ratings."""
    return snapshots.score_volatility(read_snapshots(spark, data_dir), 10)


SCORE_VOLATILITY_SQL = DEDUP_EVENTS_SQL + """
SELECT movie_id, count(*) AS scored_crawls, avg(rating_score) AS mean_score,
       stddev_samp(rating_score) AS stddev_score, min(rating_score) AS min_score, max(rating_score) AS max_score,
       CAST(ROUND(CAST(max(rating_score) - min(rating_score) AS DECIMAL(28, 9)), 1) AS DOUBLE) AS score_range
FROM ev WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan')
GROUP BY movie_id HAVING count(*) >= 10
"""


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-days on which crawler channels saw different scores, to find a channel that misreads pages."""
    return snapshots.source_disagreement(read_snapshots(spark, data_dir))


SOURCE_DISAGREEMENT_SQL = DEDUP_EVENTS_SQL + """,
s AS (SELECT movie_id, CAST(crawled_at AS DATE) AS day, source,
             arg_max(rating_score, (crawled_at, snapshot_id)) AS score
      FROM ev WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan')
      GROUP BY movie_id, CAST(crawled_at AS DATE), source)
SELECT * FROM (
  SELECT movie_id, day, count(*) AS channels, min(score) AS low_score, max(score) AS high_score,
         CAST(ROUND(CAST(max(score) - min(score) AS DECIMAL(28, 9)), 1) AS DOUBLE) AS spread
  FROM s GROUP BY movie_id, day) WHERE spread > 0
"""


def snapshot_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films crawled but missing from the catalogue."""
    return snapshots.snapshot_orphans(read_snapshots(spark, data_dir), read_films(spark, data_dir))


SNAPSHOT_ORPHANS_SQL = DEDUP_EVENTS_SQL + """
SELECT movie_id, count(*) AS snapshots, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at
FROM ev WHERE movie_id NOT IN (SELECT movie_id FROM films WHERE movie_id IS NOT NULL) GROUP BY movie_id
"""


def score_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl at which a film's observed score changed."""
    return snapshots.score_change_events(read_snapshots(spark, data_dir))


SCORE_CHANGE_EVENTS_SQL = DEDUP_EVENTS_SQL + """,
s AS (SELECT snapshot_id, movie_id, crawled_at, rating_score,
             lag(rating_score) OVER (PARTITION BY movie_id ORDER BY crawled_at, snapshot_id) AS prev_score
      FROM ev WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan'))
SELECT snapshot_id, movie_id, crawled_at, prev_score, rating_score, delta FROM (
  SELECT *, CAST(ROUND(CAST(rating_score - prev_score AS DECIMAL(28, 9)), 1) AS DOUBLE) AS delta
  FROM s WHERE prev_score IS NOT NULL) WHERE delta <> 0
"""


def crawl_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: distinct crawls and the mean, longest and approximate median gap between consecutive crawls."""
    return snapshots.crawl_gap_stats(read_snapshots(spark, data_dir))


# The exact columns of crawl_gap_stats; the median gap is approximate and is
# checked against its rank bounds instead.
CRAWL_GAP_EXACT_SQL = DEDUP_EVENTS_SQL + """,
g AS (SELECT movie_id, crawled_at,
             epoch_us(crawled_at) - epoch_us(lag(crawled_at) OVER (PARTITION BY movie_id ORDER BY crawled_at, snapshot_id))
               AS gap_us
      FROM ev)
SELECT movie_id, count(*) AS crawls, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(crawled_at)) - epoch_us(min(crawled_at))) / 1e6 / (count(*) - 1) END
         AS mean_gap_seconds,
       max(gap_us) / 1e6 AS max_gap_seconds
FROM g GROUP BY movie_id
"""

# Every gap between consecutive distinct crawls of a film, in seconds.
CRAWL_GAPS_SQL = DEDUP_EVENTS_SQL + """
SELECT movie_id, gap_us / 1e6 AS gap_seconds FROM (
  SELECT movie_id,
         epoch_us(crawled_at) - epoch_us(lag(crawled_at) OVER (PARTITION BY movie_id ORDER BY crawled_at, snapshot_id))
           AS gap_us
  FROM ev) WHERE gap_us IS NOT NULL
"""


def approx_distinct_films_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct films crawled per UTC day."""
    return approx.distinct_films_by_day(read_snapshots(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films taking at least one percent of all crawl events."""
    return approx.heavy_hitters(read_snapshots(spark, data_dir), 0.01)


def approx_score_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quartiles per release year after 1900."""
    return approx.score_quartiles_by_year(cleaned_catalog(spark, data_dir))


def approx_vote_median_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median vote count per decade 1950-2025."""
    return approx.vote_median_by_decade(cleaned_catalog(spark, data_dir))


def weekly_trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly chart: the ten films that gained most votes since the week before."""
    return snapshots.weekly_trending(read_snapshots(spark, data_dir), 10)


WEEKLY_TRENDING_FILMS_SQL = DEDUP_EVENTS_SQL + """,
w AS (SELECT movie_id, CAST(date_trunc('week', CAST(crawled_at AS DATE)) AS DATE) AS week_start,
             arg_max(rating_count, (crawled_at, snapshot_id)) AS vote_count
      FROM ev WHERE rating_count IS NOT NULL GROUP BY 1, 2),
g AS (SELECT w.week_start, w.movie_id, w.vote_count, w.vote_count - b.vote_count AS gain
      FROM w JOIN w b ON w.movie_id = b.movie_id AND w.week_start = b.week_start + 7)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id) AS INTEGER) AS rank,
       movie_id, vote_count, gain
FROM g WHERE gain > 0 QUALIFY rank <= 10
"""


def catalog_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue crawl beside the score that crawl events had last shown for its film, to find misread scores."""
    return snapshots.last_seen_scores(read_films(spark, data_dir), read_snapshots(spark, data_dir))


CATALOG_SCORE_CHECK_SQL = DEDUP_EVENTS_SQL + """,
f AS (SELECT DISTINCT movie_id, crawled_at,
             CASE WHEN CAST(rating_score AS VARCHAR) = 'nan' THEN NULL ELSE rating_score END AS catalog_score FROM films),
m AS (SELECT f.movie_id, f.crawled_at, max(f.catalog_score) AS catalog_score,
             arg_max(ev.snapshot_id, (ev.crawled_at, ev.snapshot_id)) AS event_id, max(ev.crawled_at) AS event_at,
             arg_max(ev.rating_score, (ev.crawled_at, ev.snapshot_id)) AS event_score
      FROM f LEFT JOIN ev ON ev.movie_id = f.movie_id AND ev.crawled_at <= f.crawled_at
        AND ev.rating_score IS NOT NULL AND NOT (CAST(ev.rating_score AS VARCHAR) = 'nan')
      GROUP BY 1, 2)
SELECT *, CAST(ROUND(CAST(catalog_score - event_score AS DECIMAL(28, 9)), 1) AS DOUBLE) AS score_gap FROM m
"""


def score_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, when its observed score shifted most lastingly, and by how much."""
    return shifts.score_shifts(read_snapshots(spark, data_dir))


SCORE_SHIFTS_SQL = DEDUP_EVENTS_SQL + """,
s AS (SELECT movie_id, crawled_at, snapshot_id, CAST(rating_score AS DECIMAL(30, 15)) AS score FROM ev
      WHERE rating_score IS NOT NULL AND CAST(rating_score AS VARCHAR) <> 'nan'),
p AS (SELECT movie_id, crawled_at, snapshot_id, count(*) OVER f AS n, sum(score) OVER f AS total,
             count(*) OVER w AS a, sum(score) OVER w AS before
      FROM s WINDOW f AS (PARTITION BY movie_id), w AS (PARTITION BY movie_id ORDER BY crawled_at, snapshot_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT *, n - a AS b, CAST(before AS DOUBLE) / a AS m1, CAST(total - before AS DOUBLE) / (n - a) AS m2
      FROM p WHERE a >= 5 AND n - a >= 5),
x AS (SELECT *, (m2 - m1) * (m2 - m1) * a * b / n AS weight FROM m),
t AS (SELECT *, max(weight) OVER (PARTITION BY movie_id) AS most FROM x)
SELECT movie_id, crawled_at AS shift_at, a AS events_before, b AS events_after, m1 AS mean_before, m2 AS mean_after, m2 - m1 AS shift
FROM t WHERE most > 1e-9 AND weight >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at, snapshot_id) = 1
"""


def rolling_crawled_films(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """How many different films were crawled in the last 7 and 30 days, for every day, from one stored sketch a day."""
    path = table_dir or new_run_dir(spark, "film_sketches")
    write_table(approx.daily_film_sketches(read_snapshots(spark, data_dir)), path)
    return approx.rolling_films(spark.read.parquet(path))


def refreshed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalogue rows with newer score and vote count from later crawls (not written)."""
    base = cleaning.latest_record(read_films(spark, data_dir))
    return snapshots.refresh_catalog(base, snapshots.latest_film_scores(read_snapshots(spark, data_dir)))


def store_changes(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write the rows that the table of films at ``path`` lacks or holds with other values; return it as stored."""
    stored = read_keyed_table(spark, path, ["movie_id"])
    upsert(rows if stored is None else rows.subtract(stored.select(*rows.columns)), path)
    return read_keyed_table(spark, path, ["movie_id"]).select(*rows.columns)


def catalog_refresh_from_snapshots(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Refresh the current-catalogue table in place from later crawl observations.

    The table, keyed by ``movie_id``, starts as the latest catalogue row per
    film with the refresh applied; later runs write the rows that differ from
    the stored ones: new films, newer crawls and newer observations.  Returns the table as stored.
    """
    path = table_path or new_run_dir(spark, "current_catalog")
    base = cleaning.latest_record(read_films(spark, data_dir))
    refreshed = snapshots.refresh_catalog(base, snapshots.latest_film_scores(read_snapshots(spark, data_dir)))
    return store_changes(spark, refreshed, path)


CATALOG_REFRESH_FROM_SNAPSHOTS_SQL = DEDUP_EVENTS_SQL + """,
base AS (SELECT DISTINCT f.* FROM films f
         JOIN (SELECT movie_id, max(crawled_at) AS crawled_at FROM films GROUP BY movie_id) l
           ON f.movie_id = l.movie_id AND f.crawled_at = l.crawled_at),
s AS (SELECT movie_id, arg_max(rating_score, (crawled_at, snapshot_id)) AS latest_score,
             max(crawled_at) AS latest_score_at
      FROM ev WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan') GROUP BY movie_id),
c AS (SELECT movie_id, arg_max(rating_count, (crawled_at, snapshot_id)) AS latest_count,
             max(crawled_at) AS latest_count_at
      FROM ev WHERE rating_count IS NOT NULL GROUP BY movie_id)
SELECT b.movie_id, b.title, b.year,
       CASE WHEN coalesce(s.latest_score_at > b.crawled_at, false) THEN s.latest_score ELSE b.rating_score END
         AS rating_score,
       CASE WHEN coalesce(c.latest_count_at > b.crawled_at, false) THEN c.latest_count ELSE b.rating_count END
         AS rating_count,
       b.genres, b.regions, b.runtime_min, b.summary, b.crawled_at,
       coalesce(s.latest_score_at > b.crawled_at, false) AS score_refreshed,
       coalesce(c.latest_count_at > b.crawled_at, false) AS count_refreshed
FROM base b LEFT JOIN s USING (movie_id) LEFT JOIN c USING (movie_id)
"""
