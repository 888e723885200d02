"""Full-text search through a stored inverted index, ranked by BM25.

A term is a single Han character, or a longest run of other letters, marks and
digits; case and composition don't matter.  The index is a folder of three
tables: ``films`` with the length of every text, ``postings`` with how often a
term stands in a film, and ``terms`` with the number of films that have it.
Postings are stored in the order of their terms, so a search reads few of them,
and those of a very common term are spread over many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.text import caseless_column
from reelstats.sources.sinks import write_table

TERM = r"\p{IsHan}|[\p{L}\p{M}\p{Nd}&&[^\p{IsHan}]]+"
#: How soon repeats of a term stop to count, and how much the length of a text matters.
K1, B = 1.2, 0.75
#: About how many postings a task sorts or adds up.  Larger catalogues take more tasks, not larger ones.
TASK_ROWS = 500_000


def terms(text: str) -> Column:
    """The terms of a text column, in order and with repeats."""
    return F.regexp_extract_all(caseless_column(text), F.lit(TERM), F.lit(0))


def postings(films: DataFrame) -> DataFrame:
    """``movie_id, length, term, times`` for each different term of ``films``, which has columns ``movie_id``, ``length`` and ``terms``.

    Terms are sorted and counted text by text, so a task needs room for one text, however many it reads.
    """
    size = F.size("_terms")
    rows = films.select("movie_id", "length", F.sort_array("terms").alias("_terms"))
    starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.get("_terms", i).eqNullSafe(F.get("_terms", i - 1)))
    ends = F.concat(F.slice(starts, 2, size), F.array(size))
    counted = F.zip_with(starts, ends, lambda i, end: F.struct(F.get("_terms", i).alias("term"), (end - i).cast("long").alias("times")))
    return rows.select("movie_id", "length", F.inline(counted))


def write_index(films: DataFrame, path: str, text: str = "summary") -> None:
    """Index column ``text`` of ``films`` (one row for each ``movie_id``) in the new folder ``path``.

    Texts are read once.  Films without a term are left out.
    """
    spark = films.sparkSession
    rows = films.select("movie_id", "title", terms(text).alias("terms"))
    write_table(rows.select("*", F.size("terms").alias("length")).where("length > 0"), f"{path}/films")
    stored = spark.read.parquet(f"{path}/films")
    tasks = (stored.agg(F.sum("length")).first()[0] or 0) // TASK_ROWS + 1
    write_table(postings(stored).repartitionByRange(tasks, "term", "movie_id").sortWithinPartitions("term"), f"{path}/postings")
    counts = spark.read.parquet(f"{path}/postings").groupBy("term").agg(F.count("*").alias("films"))
    write_table(counts.repartitionByRange("term").sortWithinPartitions("term"), f"{path}/terms")


def search_index(spark: SparkSession, path: str, searches: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` best films for each of ``searches``: ``search, rank, movie_id, title, score``.

    One term is enough for a film to be found.  Only the index is read.  Films
    with equal scores come in the order of their ids.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(terms("search"))).alias("term"))
    # The words of the searches: a list that comes with the call, not with the data.
    wanted = [r.term for r in asked.collect()]
    words = sorted(set(wanted))
    films = spark.read.parquet(f"{path}/films")
    count, mean = films.agg(F.count("*"), F.avg("length")).first()
    listed = spark.read.parquet(f"{path}/terms").where(F.col("term").isin(words))
    sizes = {r.term: r.films for r in listed.collect()}
    tasks = sum(sizes.get(term, 0) for term in wanted) // TASK_ROWS + 1
    known = listed.join(asked, "term")
    found = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(words)).join(F.broadcast(known), "term")
    rarity = F.log1p((count - F.col("films") + 0.5) / (F.col("films") + 0.5))
    times = F.col("times")
    weight = rarity * (K1 + 1) * times / (times + K1 * (1 - B) + F.col("length") * (K1 * B / (mean or 1)))
    scores = found.repartition(tasks, "search", "movie_id").groupBy("search", "movie_id").agg(F.round(F.sum(weight), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "movie_id")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    # At most ``most`` rows for each search.
    return films.join(F.broadcast(best), "movie_id").select("search", "rank", "movie_id", "title", "score")
