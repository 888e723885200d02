"""Catalogue analysis queries: profile, clean, summarise and rank the films table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import display_cut
from reelstats.operators import cleaning, genres, profiling, reports, search, titles
from reelstats.operators.relational import run_sql
from reelstats.sources.sinks import write_table
from reelstats.sources.tables import CATALOG_SCHEMA, read_films, read_genre_names
from reelstats.workspace import new_run_dir

# Shared prefix of the reference SQL: the cleaned catalogue, with missing scores
# replaced by the global mean of present scores over all raw rows.  NaN is
# tested through its text form because DuckDB folds isnan() to false when the
# Parquet statistics of the column hold no NaN.
CLEANED_CATALOG_SQL = """
WITH score_mean AS (
  SELECT avg(rating_score) FILTER (WHERE NOT (CAST(rating_score AS VARCHAR) = 'nan')) AS m FROM films
),
cleaned AS (
  SELECT movie_id, title, year,
         CASE WHEN rating_score IS NULL OR (CAST(rating_score AS VARCHAR) = 'nan') THEN (SELECT m FROM score_mean)
              ELSE rating_score END AS rating_score,
         rating_count, genres, regions, runtime_min, summary, crawled_at
  FROM films WHERE summary IS NOT NULL
)
"""


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue that every report reads."""
    return cleaning.clean_catalog(read_films(spark, data_dir))


def catalog_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct films and rows with a score in the raw catalogue."""
    return profiling.catalog_counts(read_films(spark, data_dir))


CATALOG_ROW_COUNT_SQL = """
SELECT count(*) AS row_count, count(DISTINCT movie_id) AS distinct_films,
       count(*) FILTER (WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan')) AS rows_with_score
FROM films
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per catalogue column."""
    return profiling.null_profile(read_films(spark, data_dir))


NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM films),
c AS (
  UNPIVOT (SELECT count(*) FILTER (WHERE movie_id IS NULL) AS movie_id,
                  count(*) FILTER (WHERE title IS NULL) AS title,
                  count(*) FILTER (WHERE year IS NULL) AS year,
                  count(*) FILTER (WHERE rating_score IS NULL) AS rating_score,
                  count(*) FILTER (WHERE rating_count IS NULL) AS rating_count,
                  count(*) FILTER (WHERE genres IS NULL) AS genres,
                  count(*) FILTER (WHERE regions IS NULL) AS regions,
                  count(*) FILTER (WHERE runtime_min IS NULL) AS runtime_min,
                  count(*) FILTER (WHERE summary IS NULL) AS summary,
                  count(*) FILTER (WHERE crawled_at IS NULL) AS crawled_at
           FROM films)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(ROUND(CAST(100.0 * null_count / n AS DECIMAL(28, 9)), 2) AS DOUBLE) END AS null_pct
FROM c, t
"""


def rating_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global mean score used for imputation and how many rows it averages."""
    return cleaning.score_mean(read_films(spark, data_dir))


RATING_SCORE_MEAN_SQL = """
SELECT avg(rating_score) FILTER (WHERE NOT (CAST(rating_score AS VARCHAR) = 'nan')) AS mean_score,
       count(*) FILTER (WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan')) AS scored_rows
FROM films
"""


def impute_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with missing scores filled by the global mean."""
    return cleaning.impute_mean(read_films(spark, data_dir), "rating_score")


IMPUTE_SCORE_MEAN_SQL = """
WITH score_mean AS (
  SELECT avg(rating_score) FILTER (WHERE NOT (CAST(rating_score AS VARCHAR) = 'nan')) AS m FROM films
)
SELECT movie_id, title, year,
       CASE WHEN rating_score IS NULL OR (CAST(rating_score AS VARCHAR) = 'nan') THEN (SELECT m FROM score_mean)
            ELSE rating_score END AS rating_score,
       rating_count, genres, regions, runtime_min, summary, crawled_at
FROM films
"""


def drop_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that have a synopsis (blank ones included)."""
    return cleaning.drop_missing(read_films(spark, data_dir), ["summary"])


DROP_MISSING_SUMMARY_SQL = "SELECT * FROM films WHERE summary IS NOT NULL"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting of the cleaning step."""
    return profiling.cleaning_audit(read_films(spark, data_dir), ["summary"])


CLEANING_AUDIT_SQL = """
SELECT count(*) AS rows_before, count(summary) AS rows_after, count(*) - count(summary) AS rows_dropped
FROM films
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and range of score, votes and year after cleaning."""
    return profiling.describe_numeric(cleaned_catalog(spark, data_dir), ["rating_score", "rating_count", "year"])


NUMERIC_SUMMARY_SQL = CLEANED_CATALOG_SQL + """
SELECT 'rating_score' AS column_name, count(rating_score) AS non_null, avg(rating_score) AS mean,
       stddev_samp(rating_score) AS stddev, min(rating_score) AS min_value, max(rating_score) AS max_value
FROM cleaned
UNION ALL
SELECT 'rating_count', count(rating_count), avg(rating_count), stddev_samp(rating_count),
       CAST(min(rating_count) AS DOUBLE), CAST(max(rating_count) AS DOUBLE)
FROM cleaned
UNION ALL
SELECT 'year', count(year), avg(year), stddev_samp(year), CAST(min(year) AS DOUBLE), CAST(max(year) AS DOUBLE)
FROM cleaned
"""


def films_missing_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose score is NULL."""
    return cleaning.missing_score_rows(read_films(spark, data_dir))


FILMS_MISSING_SCORE_SQL = "SELECT * FROM films WHERE rating_score IS NULL"


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year after 1900: rows, mean score, total votes (newest first)."""
    return reports.yearly_stats(cleaned_catalog(spark, data_dir)).orderBy(F.col("year").desc())


YEARLY_STATS_SQL = CLEANED_CATALOG_SQL + """
SELECT year, count(*) AS movie_count, avg(rating_score) AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM cleaned WHERE year > 1900 GROUP BY year ORDER BY year DESC
"""


def recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest years of the yearly statistics, mean rounded to 2 places."""
    return reports.recent_years(cleaned_catalog(spark, data_dir), 10)


RECENT_YEARS_SQL = CLEANED_CATALOG_SQL + """
SELECT year, count(*) AS movie_count,
       CAST(ROUND(CAST(avg(rating_score) AS DECIMAL(28, 9)), 2) AS DOUBLE) AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM cleaned WHERE year > 1900 GROUP BY year ORDER BY year DESC LIMIT 10
"""


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade 1950-2025: rows, rounded mean score, rounded mean votes."""
    return reports.decade_trend(cleaned_catalog(spark, data_dir)).orderBy("decade")


DECADE_TREND_SQL = CLEANED_CATALOG_SQL + """
SELECT CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade,
       count(*) AS movie_count,
       CAST(ROUND(CAST(avg(rating_score) AS DECIMAL(28, 9)), 2) AS DOUBLE) AS avg_rating,
       CAST(ROUND(CAST(avg(rating_count) AS DECIMAL(38, 9)), 0) AS DOUBLE) AS avg_comment_count
FROM cleaned WHERE year >= 1950 AND year < 2026 GROUP BY 1 ORDER BY 1
"""


def top_rated_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-scored rows with more than 100,000 ratings."""
    return reports.top_rated_popular(cleaned_catalog(spark, data_dir), 20, 100_000)


TOP_RATED_POPULAR_SQL = CLEANED_CATALOG_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rating_score DESC, movie_id, crawled_at) AS INTEGER) AS position,
       movie_id, title, year, rating_score, rating_count
FROM cleaned WHERE rating_count > 100000
ORDER BY rating_score DESC, movie_id, crawled_at LIMIT 20
"""

_GENRE_RANK_SQL = CLEANED_CATALOG_SQL + """,
ranked AS (
  SELECT split_part(genres, '/', 1) AS main_genre,
         CAST(row_number() OVER (PARTITION BY split_part(genres, '/', 1)
                                 ORDER BY rating_score DESC, movie_id, crawled_at) AS INTEGER) AS rank,
         movie_id, title, year, rating_score
  FROM cleaned WHERE genres IS NOT NULL AND rating_count > 5000
)
"""


def top_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best rows of each main genre among films with more than 5,000 ratings."""
    return reports.top_per_genre(cleaned_catalog(spark, data_dir), 5, 5000)


TOP_PER_GENRE_SQL = _GENRE_RANK_SQL + "SELECT * FROM ranked WHERE rank <= 5 ORDER BY main_genre, rank"


def genre_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-voted row ranked within its main genre."""
    return reports.genre_rank_all(cleaned_catalog(spark, data_dir), 5000)


GENRE_RANK_ALL_SQL = _GENRE_RANK_SQL + "SELECT * FROM ranked"


def films_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue numbered in one global order by score."""
    return reports.films_by_score(cleaned_catalog(spark, data_dir))


FILMS_BY_SCORE_SQL = CLEANED_CATALOG_SQL + """
SELECT row_number() OVER (ORDER BY rating_score DESC, movie_id, crawled_at) AS position,
       movie_id, title, year, rating_score, rating_count
FROM cleaned
"""


def main_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean score per main genre."""
    return reports.main_genre_counts(cleaned_catalog(spark, data_dir))


MAIN_GENRE_COUNTS_SQL = CLEANED_CATALOG_SQL + """
SELECT split_part(genres, '/', 1) AS main_genre, count(*) AS movie_count, avg(rating_score) AS avg_rating
FROM cleaned WHERE genres IS NOT NULL GROUP BY 1
"""


def yearly_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year after 1900 and main genre: rows, mean score, total votes."""
    return reports.yearly_genre_stats(cleaned_catalog(spark, data_dir))


YEARLY_GENRE_STATS_SQL = CLEANED_CATALOG_SQL + """
SELECT year, split_part(genres, '/', 1) AS main_genre, count(*) AS movie_count,
       avg(rating_score) AS avg_rating, CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM cleaned WHERE year > 1900 AND genres IS NOT NULL GROUP BY 1, 2
"""


def decade_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade 1950-2025 and main genre: rows and rounded mean score."""
    return reports.decade_genre_trend(cleaned_catalog(spark, data_dir))


DECADE_GENRE_TREND_SQL = CLEANED_CATALOG_SQL + """
SELECT CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade,
       split_part(genres, '/', 1) AS main_genre, count(*) AS movie_count,
       CAST(ROUND(CAST(avg(rating_score) AS DECIMAL(28, 9)), 2) AS DOUBLE) AS avg_rating
FROM cleaned WHERE year >= 1950 AND year < 2026 AND genres IS NOT NULL GROUP BY 1, 2
"""


def top_rated_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best popular rows of each decade 1950-2025."""
    return reports.top_rated_per_decade(cleaned_catalog(spark, data_dir), 10, 100_000)


TOP_RATED_PER_DECADE_SQL = CLEANED_CATALOG_SQL + """,
ranked AS (
  SELECT CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade, movie_id, title, year,
         rating_score, crawled_at
  FROM cleaned WHERE year >= 1950 AND year < 2026 AND rating_count > 100000
)
SELECT decade, rank, movie_id, title, year, rating_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY rating_score DESC, movie_id, crawled_at)
                 AS INTEGER) AS rank
  FROM ranked) WHERE rank <= 10
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw present scores in one-point bands."""
    return profiling.score_histogram(read_films(spark, data_dir))


SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT CAST(floor(rating_score) AS INTEGER) AS band FROM films
           WHERE rating_score IS NOT NULL AND NOT (CAST(rating_score AS VARCHAR) = 'nan'))
SELECT band, count(*) AS film_rows, count(*) / (SELECT count(*) FROM s) AS share FROM s GROUP BY band
"""


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production region: member rows, mean score, total votes."""
    return reports.region_stats(cleaned_catalog(spark, data_dir))


REGION_STATS_SQL = CLEANED_CATALOG_SQL + """,
pieces AS (
  SELECT DISTINCT r.rid, trim(r.piece) AS region, r.rating_score, r.rating_count FROM (
    SELECT rid, unnest(string_split(regions, '/')) AS piece, rating_score, rating_count
    FROM (SELECT row_number() OVER () AS rid, * FROM cleaned WHERE regions IS NOT NULL)) r
  WHERE trim(r.piece) <> ''
)
SELECT region, count(*) AS movie_count, avg(rating_score) AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM pieces GROUP BY region
"""


def canonical_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean score per canonical main genre."""
    return genres.canonical_genre_stats(cleaned_catalog(spark, data_dir), read_genre_names(spark, data_dir))


CANONICAL_GENRE_STATS_SQL = CLEANED_CATALOG_SQL + """
SELECT g.genre, count(*) AS movie_count, avg(c.rating_score) AS avg_rating
FROM cleaned c LEFT JOIN genre_names g ON trim(split_part(c.genres, '/', 1)) = g.token
WHERE c.genres IS NOT NULL GROUP BY g.genre
"""


def genre_membership_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean score per canonical genre, counting every listed genre."""
    return genres.genre_membership_stats(cleaned_catalog(spark, data_dir), read_genre_names(spark, data_dir))


GENRE_MEMBERSHIP_STATS_SQL = CLEANED_CATALOG_SQL + """,
tagged AS (SELECT row_number() OVER () AS rid, genres, rating_score FROM cleaned WHERE genres IS NOT NULL),
members AS (
  SELECT DISTINCT t.rid, g.genre, t.rating_score
  FROM (SELECT rid, rating_score, trim(unnest(string_split(genres, '/'))) AS token FROM tagged) t
  JOIN genre_names g ON g.token = t.token
)
SELECT genre, count(*) AS movie_count, avg(rating_score) AS avg_rating FROM members GROUP BY genre
"""


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two canonical genres are listed on the same row, with those rows' mean score."""
    return genres.genre_pair_counts(cleaned_catalog(spark, data_dir), read_genre_names(spark, data_dir))


GENRE_PAIR_COUNTS_SQL = CLEANED_CATALOG_SQL + """,
tagged AS (SELECT row_number() OVER () AS rid, genres, rating_score FROM cleaned WHERE genres IS NOT NULL),
members AS (
  SELECT DISTINCT t.rid, g.genre, t.rating_score
  FROM (SELECT rid, rating_score, trim(unnest(string_split(genres, '/'))) AS token FROM tagged) t
  JOIN genre_names g ON g.token = t.token
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count, avg(a.rating_score) AS avg_rating
FROM members a JOIN members b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""


def score_quartiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year after 1900: row count and exact score quartiles."""
    return reports.score_quartiles_by_year(cleaned_catalog(spark, data_dir)).orderBy("year")


SCORE_QUARTILES_BY_YEAR_SQL = CLEANED_CATALOG_SQL + """
SELECT year, count(*) AS movie_count,
       quantile_cont(rating_score, 0.25) AS p25, quantile_cont(rating_score, 0.5) AS p50, quantile_cont(rating_score, 0.75) AS p75
FROM cleaned WHERE year > 1900 GROUP BY year ORDER BY year
"""


def runtime_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade 1950-2025: rows with a known running time, its mean and exact median."""
    return reports.runtime_by_decade(cleaned_catalog(spark, data_dir)).orderBy("decade")


RUNTIME_BY_DECADE_SQL = CLEANED_CATALOG_SQL + """
SELECT CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade,
       count(*) AS movie_count,
       avg(runtime_min) AS avg_runtime,
       CAST(median(runtime_min) AS DOUBLE) AS median_runtime
FROM cleaned
WHERE year >= 1950 AND year < 2026 AND runtime_min >= 1
GROUP BY 1 ORDER BY 1
"""


def unknown_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens the lookup does not know, with the rows using them."""
    return genres.unknown_genre_tokens(read_films(spark, data_dir), read_genre_names(spark, data_dir))


UNKNOWN_GENRE_TOKENS_SQL = """
WITH tagged AS (SELECT row_number() OVER () AS rid, genres FROM films WHERE genres IS NOT NULL),
tokens AS (
  SELECT DISTINCT rid, token FROM (
    SELECT rid, trim(unnest(string_split(genres, '/'))) AS token FROM tagged) WHERE token <> ''
)
SELECT token, count(*) AS film_rows FROM tokens
WHERE token NOT IN (SELECT token FROM genre_names) GROUP BY token
"""


def catalog_preview(spark: SparkSession, data_dir: str, n: int = 5, width: int = 60) -> DataFrame:
    """The first ``n`` raw rows by id and crawl time, strings cut to ``width`` for display."""
    films = read_films(spark, data_dir)
    first = films.orderBy("movie_id", "crawled_at").limit(n)
    cols = [
        display_cut(c, width).alias(c) if t == "string" else F.col(c) for c, t in first.dtypes
    ]
    return first.select(*cols)


CATALOG_PREVIEW_SQL = """
SELECT movie_id,
       CASE WHEN length(title) > 60 THEN substr(title, 1, 57) || '...' ELSE title END AS title,
       year, rating_score, rating_count,
       CASE WHEN length(genres) > 60 THEN substr(genres, 1, 57) || '...' ELSE genres END AS genres,
       CASE WHEN length(regions) > 60 THEN substr(regions, 1, 57) || '...' ELSE regions END AS regions,
       runtime_min,
       CASE WHEN length(summary) > 60 THEN substr(summary, 1, 57) || '...' ELSE summary END AS summary,
       crawled_at
FROM films ORDER BY movie_id, crawled_at LIMIT 5
"""


def films_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls stored more than once, with their number of copies."""
    return cleaning.exact_duplicates(read_films(spark, data_dir))


FILMS_EXACT_DUPLICATES_SQL = """
SELECT movie_id, crawled_at, count(*) AS copies FROM films GROUP BY movie_id, crawled_at HAVING count(*) >= 2
"""


def films_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per film: its most recent crawl."""
    return cleaning.latest_record(read_films(spark, data_dir))


FILMS_LATEST_RECORD_SQL = """
SELECT DISTINCT f.* FROM films f
JOIN (SELECT movie_id, max(crawled_at) AS crawled_at FROM films GROUP BY movie_id) l
  ON f.movie_id = l.movie_id AND f.crawled_at = l.crawled_at
"""


# Tables the catalogue analysis run publishes besides the cleaned catalogue.
ANALYSIS_REPORTS = ("recent_years", "top_rated_popular", "decade_trend", "top_per_genre")


def publish_analysis(spark: SparkSession, films: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned catalogue of ``films`` with its profile and reports; returns it as stored.

    Writes the null profile, the cleaning audit and the numeric summary, the
    cleaned catalogue (scores imputed with the mean of all raw rows, rows without
    summary dropped) and the four reports, all as Parquet tables under
    ``out_dir``.  The reports read the written cleaned table, so the raw scan and
    the mean are computed once and the reports' lineage starts at a stored table.
    """
    out = out_dir.rstrip("/")
    write_table(profiling.null_profile(films), f"{out}/null_profile")
    write_table(profiling.cleaning_audit(films, ["summary"]), f"{out}/cleaning_audit")
    write_table(cleaning.clean_catalog(films), f"{out}/cleaned_catalog")
    cleaned = spark.read.schema(CATALOG_SCHEMA).parquet(f"{out}/cleaned_catalog")
    write_table(profiling.describe_numeric(cleaned, ["rating_score", "rating_count", "year"]), f"{out}/numeric_summary")
    write_table(reports.recent_years(cleaned, 10), f"{out}/recent_years")
    write_table(reports.top_rated_popular(cleaned, 20, 100_000), f"{out}/top_rated_popular")
    write_table(reports.decade_trend(cleaned), f"{out}/decade_trend")
    write_table(reports.top_per_genre(cleaned, 5, 5000), f"{out}/top_per_genre")
    return cleaned


def catalog_analysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue analysis run end to end; returns the published cleaned catalogue."""
    return publish_analysis(spark, read_films(spark, data_dir), out_dir or new_run_dir(spark, "catalog_analysis"))


CATALOG_ANALYSIS_JOB_SQL = CLEANED_CATALOG_SQL + "SELECT * FROM cleaned"


GENRE_PEERS = r"""
WITH voted AS (
  SELECT m.movie_id, m.title, m.year, g.genre, m.rating_score
  FROM movies m JOIN genre_names g
    ON regexp_replace(substring_index(m.genres, '/', 1), r'(?U)^\s+|\s+$', '') = g.token
  WHERE m.rating_count > 5000
),
by_genre AS (SELECT genre, count(*) AS peers, avg(rating_score) AS peer_mean FROM voted GROUP BY genre)
SELECT movie_id, title, year, genre, rating_score, peers, peer_mean,
       CAST(round(CAST(rating_score - peer_mean AS DECIMAL(28, 9)), 2) AS DOUBLE) AS lift
FROM voted JOIN by_genre USING (genre)
"""


def sql_genre_peers(spark: SparkSession, data_dir: str, question: str = GENRE_PEERS) -> DataFrame:
    """The answer to a question in SQL over the tables ``movies`` (cleaned) and ``genre_names``.

    By default: how each film with over 5,000 votes scores against the others of its main genre.
    """
    return run_sql(spark, question, movies=cleaned_catalog(spark, data_dir), genre_names=read_genre_names(spark, data_dir))


SQL_GENRE_PEERS_SQL = CLEANED_CATALOG_SQL + """,
v AS (SELECT c.movie_id, c.title, c.year, g.genre, c.rating_score
      FROM cleaned c JOIN genre_names g ON trim(split_part(c.genres, '/', 1)) = g.token WHERE c.rating_count > 5000)
SELECT *, CAST(ROUND(CAST(rating_score - peer_mean AS DECIMAL(28, 9)), 2) AS DOUBLE) AS lift FROM (
  SELECT *, count(*) OVER (PARTITION BY genre) AS peers, avg(rating_score) OVER (PARTITION BY genre) AS peer_mean FROM v)
"""


def same_title_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that share a title under different ids: likely duplicates if of one year, else remakes."""
    return titles.same_title_films(cleaning.latest_record(read_films(spark, data_dir)))


def near_title_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of titles that are nearly but not quite the same, with the films that have them."""
    return titles.near_title_films(cleaning.latest_record(read_films(spark, data_dir)))


SEARCHES = ("Ka lo", "龙夜雪", "VEN 梦 tor", "zzzz")


def film_search_job(spark: SparkSession, data_dir: str, index_dir: str | None = None, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Index all synopses in ``index_dir`` and answer ``searches`` from the index, ten films each."""
    index = index_dir or new_run_dir(spark, "synopsis_index")
    search.write_index(cleaning.latest_record(read_films(spark, data_dir)), index)
    return search.search_index(spark, index, searches)


def catalog_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report of the cleaned catalogue by decade, main genre and region with all subtotals and the grand total."""
    return genres.catalog_subtotals(cleaned_catalog(spark, data_dir), read_genre_names(spark, data_dir))


CATALOG_SUBTOTALS_SQL = CLEANED_CATALOG_SQL + """,
r AS (SELECT row_number() OVER () AS rid, rating_score, rating_count, g.genre,
             CASE WHEN year BETWEEN 1950 AND 2025 THEN (year // 10 * 10) || 's' END AS decade,
             list_distinct(list_filter(list_transform(string_split(regions, '/'), lambda x: trim(x)), lambda x: x <> '')) AS listed
      FROM cleaned c LEFT JOIN genre_names g ON trim(split_part(c.genres, '/', 1)) = g.token),
e AS (SELECT * EXCLUDE listed, unnest(CASE WHEN len(listed) > 0 THEN listed ELSE [NULL] END) AS region FROM r)
SELECT grouping(decade) = 0 AS by_decade, grouping(genre) = 0 AS by_genre, false AS by_region, decade, genre, NULL AS region,
       count(*) AS movie_count, avg(rating_score) AS avg_rating, CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM r GROUP BY CUBE (decade, genre)
UNION ALL
SELECT grouping(decade) = 0, grouping(genre) = 0, true, decade, genre, region,
       count(*), avg(rating_score), CAST(sum(rating_count) AS BIGINT)
FROM e GROUP BY region, CUBE (decade, genre)
"""


def genre_region_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres and production regions that at least one film in a hundred has together, and how much more often than by chance."""
    return genres.genre_region_sets(cleaning.latest_record(read_films(spark, data_dir)), read_genre_names(spark, data_dir))
