"""Catalogue queries against their reference SQL on the odd and sf0.01 tables."""

from __future__ import annotations

import pytest

from reelstats.plans import catalog
from tests.compare import assert_same_rows

CASES = [
    (catalog.catalog_analysis_job, catalog.CATALOG_ANALYSIS_JOB_SQL),
    (catalog.catalog_row_count, catalog.CATALOG_ROW_COUNT_SQL),
    (catalog.null_profile, catalog.NULL_PROFILE_SQL),
    (catalog.rating_score_mean, catalog.RATING_SCORE_MEAN_SQL),
    (catalog.impute_score_mean, catalog.IMPUTE_SCORE_MEAN_SQL),
    (catalog.drop_missing_summary, catalog.DROP_MISSING_SUMMARY_SQL),
    (catalog.cleaning_audit, catalog.CLEANING_AUDIT_SQL),
    (catalog.numeric_summary, catalog.NUMERIC_SUMMARY_SQL),
    (catalog.films_missing_score, catalog.FILMS_MISSING_SCORE_SQL),
    (catalog.yearly_stats, catalog.YEARLY_STATS_SQL),
    (catalog.recent_years, catalog.RECENT_YEARS_SQL),
    (catalog.decade_trend, catalog.DECADE_TREND_SQL),
    (catalog.top_rated_popular, catalog.TOP_RATED_POPULAR_SQL),
    (catalog.top_per_genre, catalog.TOP_PER_GENRE_SQL),
    (catalog.genre_rank_all, catalog.GENRE_RANK_ALL_SQL),
    (catalog.films_by_score, catalog.FILMS_BY_SCORE_SQL),
    (catalog.main_genre_counts, catalog.MAIN_GENRE_COUNTS_SQL),
    (catalog.yearly_genre_stats, catalog.YEARLY_GENRE_STATS_SQL),
    (catalog.decade_genre_trend, catalog.DECADE_GENRE_TREND_SQL),
    (catalog.top_rated_per_decade, catalog.TOP_RATED_PER_DECADE_SQL),
    (catalog.score_histogram, catalog.SCORE_HISTOGRAM_SQL),
    (catalog.region_stats, catalog.REGION_STATS_SQL),
    (catalog.canonical_genre_stats, catalog.CANONICAL_GENRE_STATS_SQL),
    (catalog.genre_membership_stats, catalog.GENRE_MEMBERSHIP_STATS_SQL),
    (catalog.genre_pair_counts, catalog.GENRE_PAIR_COUNTS_SQL),
    (catalog.runtime_by_decade, catalog.RUNTIME_BY_DECADE_SQL),
    (catalog.score_quartiles_by_year, catalog.SCORE_QUARTILES_BY_YEAR_SQL),
    (catalog.unknown_genre_tokens, catalog.UNKNOWN_GENRE_TOKENS_SQL),
    (catalog.catalog_preview, catalog.CATALOG_PREVIEW_SQL),
    (catalog.films_exact_duplicates, catalog.FILMS_EXACT_DUPLICATES_SQL),
    (catalog.sql_genre_peers, catalog.SQL_GENRE_PEERS_SQL),
    (catalog.catalog_subtotals, catalog.CATALOG_SUBTOTALS_SQL),
    (catalog.films_latest_record, catalog.FILMS_LATEST_RECORD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, root, query, sql, which):
    data_dir = f"{root}/{which}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)
