"""Schemas and readers of the stored tables.

Every table is read with its declared schema, so no job pays for inference and
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating_score", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("regions", T.StringType()),
        T.StructField("runtime_min", T.IntegerType()),
        T.StructField("summary", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("rating_score", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

GENRE_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: one row per crawl of a film page."""
    return read_table(spark, data_dir, "films", CATALOG_SCHEMA)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl events of score and vote count, in arrival order."""
    return read_table(spark, data_dir, "film_snapshots", SNAPSHOT_SCHEMA)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports: one row per landed file with its bytes."""
    return read_table(spark, data_dir, "film_files", LANDING_FILE_SCHEMA)


def read_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of genre tokens (Chinese or English) to canonical English names."""
    return read_table(spark, data_dir, "genre_names", GENRE_NAMES_SCHEMA)
