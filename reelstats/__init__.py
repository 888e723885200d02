"""reelstats: PySpark jobs for a scraped film-rating catalogue.

The library profiles and cleans the catalogue, reports yearly, decade and genre
trends, ranks films overall and within groups, follows re-crawls of film pages,
ingests raw CSV exports, trains rating models with MLlib and keeps derived
tables current with Structured Streaming.  Every function takes and returns
Spark DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
