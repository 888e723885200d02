"""Keyed tables hold the newest row of each key, whatever happens to an update."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.plans import snapshots
from reelstats.sources import sinks
from reelstats.sources.tables import read_films
from tests.compare import rows_of


def _rows(spark, path):
    return sorted(tuple(r) for r in sinks.read_keyed_table(spark, path, ["id"]).collect())


def _numbers(spark, low, high, value):
    return spark.range(low, high).select("id", F.lit(value).alias("value"))


def test_an_update_that_stopped_is_made_again(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    sinks.upsert(_numbers(spark, 0, 100, "old"), path)
    change = _numbers(spark, 90, 110, "new")
    want = [(i, "old") for i in range(90)] + [(i, "new") for i in range(90, 110)]
    # The first run of the update left only some of its rows.
    sinks.upsert(change.where("id % 3 = 0"), path, 1)
    assert sinks.read_keyed_table(spark, path, ["id"], before=1).where("value = 'new'").count() == 0
    for number in (1, 1, None):
        sinks.upsert(change, path, number)
        assert _rows(spark, path) == want


def test_empty_tables_and_null_keys(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert sinks.read_keyed_table(spark, path, ["id"]) is None
    rows = spark.createDataFrame([(None, "a")], "id long, value string")
    sinks.upsert(rows.limit(0), path)
    assert _rows(spark, path) == []
    sinks.upsert(rows, path)
    sinks.upsert(rows.withColumn("value", F.lit("b")), path)
    assert _rows(spark, path) == [(None, "b")]


def test_refresh_takes_new_films_and_newer_crawls(spark, small_dir, scratch_dir):
    films = read_films(spark, small_dir)
    newest = films.agg(F.max("movie_id")).first()[0]
    # The first run lacks one film and every crawl of the later half.
    middle = films.agg(F.expr("percentile(unix_micros(crawled_at), 0.5)")).first()[0]
    early = films.where((F.col("movie_id") != newest) & (F.unix_micros("crawled_at") <= middle))
    for run, rows in (("first", early), ("second", films)):
        rows.write.parquet(f"{scratch_dir}/{run}/films.parquet")
        spark.read.parquet(f"{small_dir}/film_snapshots.parquet").write.parquet(f"{scratch_dir}/{run}/film_snapshots.parquet")
        got = snapshots.catalog_refresh_from_snapshots(spark, f"{scratch_dir}/{run}", f"{scratch_dir}/table")
    want = snapshots.refreshed_catalog(spark, small_dir)
    assert sorted(rows_of(got.collect()), key=repr) == sorted(rows_of(want.collect()), key=repr)
