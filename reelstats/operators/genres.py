"""Genre reports that map raw genre tokens to canonical names.

``genres`` is a ``/``-separated list whose tokens are Chinese or English and
sometimes padded with spaces.  Tokens are trimmed and looked up exactly (case
and Unicode form matter) in the genre lookup table.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import decade_label, first_token, split_tokens, strip_space
from reelstats.operators.joins import sized_broadcast


def _lookup(genre_names: DataFrame) -> DataFrame:
    return sized_broadcast(genre_names.select("token", "genre"))


def canonical_genre_stats(cleaned: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Rows and mean score per canonical main genre; unknown main tokens form one NULL group."""
    rows = cleaned.where(F.col("genres").isNotNull()).select(
        strip_space(first_token("genres")).alias("token"), "rating_score"
    )
    named = rows.join(_lookup(genre_names), "token", "left")
    return named.groupBy("genre").agg(F.count("*").alias("movie_count"), F.avg("rating_score").alias("avg_rating"))


def genre_membership_stats(cleaned: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Rows and mean score per canonical genre, counting every genre a row lists once.

    Two tokens of one row may name the same genre ('剧情' and 'Drama'), so the
    (row, genre) pairs are made distinct with an aggregate keyed by a row tag
    and the genre; that shuffle is balanced because row tags are unique.
    """
    tagged = cleaned.where(F.col("genres").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    rows = tagged.select("_row", "rating_score", F.explode(F.array_distinct(split_tokens("genres"))).alias("token"))
    pairs = rows.join(_lookup(genre_names), "token", "inner")
    members = pairs.groupBy("_row", "genre").agg(F.first("rating_score").alias("rating_score"))
    return members.groupBy("genre").agg(F.count("*").alias("movie_count"), F.avg("rating_score").alias("avg_rating"))


def genre_flags(rows: DataFrame, genre_names: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with one 0/1 column for each canonical genre, and the names of these columns.

    A row belongs to a genre when any of its tokens names it.  The lookup becomes
    part of the plan, as it decides the columns; rows are neither joined nor shuffled.
    """
    found = genre_names.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.collect_set("token").alias("tokens")).orderBy("genre").collect()
    listed = split_tokens("genres")
    flags = {f"genre_{i}": F.coalesce(F.arrays_overlap(listed, F.array(*map(F.lit, r.tokens))), F.lit(False)).cast("double") for i, r in enumerate(found)}
    return rows.withColumns(flags) if flags else rows, list(flags)


def unknown_genre_tokens(films: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Trimmed genre tokens absent from the lookup, with the number of rows using each."""
    tokens = films.where(F.col("genres").isNotNull()).select(
        F.explode(F.array_distinct(split_tokens("genres"))).alias("token")
    )
    unknown = tokens.join(_lookup(genre_names), "token", "left_anti")
    return unknown.groupBy("token").agg(F.count("*").alias("film_rows"))


def genre_pair_counts(cleaned: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Rows listing both genres of each pair of canonical genres, with their mean score.

    A pair is ordered by name (``genre_a < genre_b``).  Each row's tokens are
    mapped to canonical names and gathered into a sorted set per row, an
    aggregate keyed by a unique row tag, so its shuffle is balanced.  The pairs
    are formed inside each row by array functions: a row yields at most
    G*(G-1)/2 of them for G canonical genres, a bound set by the lookup and not
    by the data.  The final aggregate combines pairs map-side, so a common pair
    such as Drama with Romance costs one partial row per task before the
    shuffle.
    """
    tagged = cleaned.where(F.col("genres").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    rows = tagged.select("_row", "rating_score", F.explode(F.array_distinct(split_tokens("genres"))).alias("token"))
    named = rows.join(_lookup(genre_names), "token", "inner")
    sets = named.groupBy("_row").agg(
        F.first("rating_score").alias("rating_score"), F.array_sort(F.collect_set("genre")).alias("_g")
    )
    sets = sets.where(F.size("_g") > 1)

    def pairs_from(x, i):
        later = F.slice(F.col("_g"), i + 2, F.size(F.col("_g")))
        return F.transform(later, lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))

    pairs = sets.select("rating_score", F.explode(F.flatten(F.transform("_g", pairs_from))).alias("_p"))
    return pairs.groupBy(F.col("_p.genre_a").alias("genre_a"), F.col("_p.genre_b").alias("genre_b")).agg(
        F.count("*").alias("movie_count"), F.avg("rating_score").alias("avg_rating")
    )


def catalog_subtotals(cleaned: DataFrame, genre_names: DataFrame, start: int = 1950, stop: int = 2026) -> DataFrame:
    """Rows, mean score and votes by decade, main genre and region, with all subtotals and the grand total.

    ``by_decade``, ``by_genre`` and ``by_region`` tell which columns a row is
    divided by, so a missing value differs from a subtotal.  A catalogue row
    counts once in each result row, however many regions it lists: it takes part
    once for all regions and once for each of them.
    """
    decade = F.when(F.col("year").between(start, stop - 1), decade_label("year")).alias("decade")
    rows = cleaned.select(decade, strip_space(first_token("genres")).alias("token"), "regions", "rating_score", "rating_count")
    listed = F.array_distinct(F.coalesce(split_tokens("regions"), F.array().cast("array<string>")))
    regions = F.when(F.size(listed) > 0, listed).otherwise(F.array(F.lit(None).cast("string")))
    marked = F.transform(regions, lambda r: F.struct(F.lit(True).alias("by_region"), r.alias("region")))
    whole = F.array(F.struct(F.lit(False).alias("by_region"), F.lit(None).cast("string").alias("region")))
    rows = rows.join(_lookup(genre_names), "token", "left").select("decade", "genre", "rating_score", "rating_count", F.inline(F.concat(whole, marked)))
    region = [F.col("by_region"), F.col("region")]
    sets = [[*region, *map(F.col, more)] for more in ((), ("decade",), ("genre",), ("decade", "genre"))]
    totals = rows.groupingSets(sets, *region, "decade", "genre").agg(
        (F.grouping("decade") == 0).alias("by_decade"),
        (F.grouping("genre") == 0).alias("by_genre"),
        F.count("*").alias("movie_count"),
        F.avg("rating_score").alias("avg_rating"),
        F.sum("rating_count").alias("total_ratings"),
    )
    return totals.select("by_decade", "by_genre", "by_region", "decade", "genre", "region", "movie_count", "avg_rating", "total_ratings")


def genre_region_sets(films: DataFrame, genre_names: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of two or more canonical genres and regions that at least ``least_percent`` of all films have together.

    ``films`` has one row for each film.  Sets of any size are found by FP-growth.  ``lift`` tells
    how much more often a set occurs than if its items were independent.
    """
    count = films.count()
    tokens = films.select("movie_id", F.explode(split_tokens("genres")).alias("token")).join(_lookup(genre_names), "token")
    named = tokens.where("genre IS NOT NULL").select("movie_id", F.concat(F.lit("g"), "genre").alias("item"))
    placed = films.select("movie_id", F.explode(split_tokens("regions")).alias("region")).select("movie_id", F.concat(F.lit("r"), "region").alias("item"))
    baskets = named.unionByName(placed).groupBy("movie_id").agg(F.collect_set("item").alias("items"))
    # FP-growth takes its limit as a share of the baskets, and films without items have none.
    least, size = max(1, -(-count * least_percent // 100)), max(1, baskets.count())
    if least > size:
        least = size + 1
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / size)).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    found = found.select("items", (F.col("freq") / count).alias("share"), F.col("freq").alias("films"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("share").alias("alone"))
    sets = found.where(F.size("items") > 1)
    chance = sets.select("items", F.explode("items").alias("item")).join(single, "item").groupBy("items").agg(F.product("alone").alias("chance"))

    def of_kind(kind: str):
        return F.array_sort(F.transform(F.filter("items", lambda i: F.left(i, F.lit(1)) == kind), lambda i: F.substr(i, F.lit(2))))

    return sets.join(chance, "items").select(of_kind("g").alias("genres"), of_kind("r").alias("regions"), "films", "share", (F.col("share") / F.col("chance")).alias("lift"))
