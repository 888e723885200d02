"""Films that share a title, or nearly do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import caseless_line_column
from reelstats.operators.components import connected_components
from reelstats.sources.sinks import stored


def same_title_films(films: DataFrame) -> DataFrame:
    """Films (one row each) whose title another film has too, with the size of that group and of its films of the same year.

    Titles are counted per year first, so one that very many films share costs
    one row a task and year in the shuffles.
    """
    named = films.select("movie_id", "title", "year", caseless_line_column("title").alias("_key")).where(F.col("_key") != "")
    by_year = named.groupBy("_key", "year").agg(F.count("*").alias("_films"), F.min("movie_id").alias("_first"))
    years = F.map_from_entries(F.collect_list(F.when(F.col("year").isNotNull(), F.struct("year", "_films"))))
    shared = by_year.groupBy("_key").agg(
        F.min("_first").alias("group_id"), F.sum("_films").alias("title_films"), years.alias("_years")
    )
    return named.join(shared.where(F.col("title_films") > 1), "_key").select(
        "movie_id", "title", "year", "group_id", "title_films", F.try_element_at("_years", "year").alias("same_year_films")
    )


#: Titles are near if at most one character in so many of the longer one has to change.
NEAR = 5
#: Lengths whose titles are cut into pieces of two characters; all others are cut into three.
CUT_IN_TWOS = (4, 5, 8)


def meeting_titles(groups: DataFrame, *within: str) -> DataFrame:
    """Pairs of titles that can be near, as ids ``a < b``: all pairs of ``near_titles`` and some others.

    The shorter title of a pair is cut into more pieces than edits are allowed,
    so at least one piece stands unchanged in the longer title.  Titles therefore
    meet on a piece and the rounded length of the shorter one.  No near pair is
    missed, and a title takes part with a number of rows in proportion to its length.

    It is enough that titles meet on the first unchanged piece.  Each piece before
    it took an edit, and so did each place by which it moved.  After it, edits make
    up for the rest of the difference in length.  This leaves few places for a piece.
    """
    rows = groups.select("id", "title", *within, F.char_length("title").alias("n")).where(F.col("n") >= NEAR - 1)
    # Lengths from 32 on are rounded down to five binary digits.
    rounded = "{0} - IF({0} < 32, 0, {0} % shiftleft(1, length(bin({0})) - 5))"
    size = f"IF({{0}} IN {CUT_IN_TWOS}, 2, 3)"
    # A title of n characters is the shorter one only where at most n / 4 edits are allowed.
    cut = "transform(sequence(0, least(n DIV {0} - 1, n DIV 4)), k -> struct(k * {0} AS place, substring(title, k * {0} + 1, {0}) AS piece))"
    short = rows.select(*within, F.col("id").alias("s"), F.col("n").alias("s_n"), F.expr(rounded.format("n")).alias("about"), F.expr(f"inline({cut.format(size.format('n'))})").alias("s_place", "piece"))
    lengths = f"array_distinct(transform(sequence(n - n DIV {NEAR}, n), m -> {rounded.format('m')}))"
    long = rows.where(F.col("n") >= NEAR).select(*within, F.col("id").alias("l"), "title", F.col("n").alias("l_n"), F.explode(F.expr(lengths)).alias("about"))
    last = f"least(l_n - {{0}}, l_n DIV {NEAR} * {{0}} + l_n - about)"
    windows = f"transform(sequence(0, {last}), k -> struct(k AS place, substring(title, CAST(k AS INT) + 1, {{0}}) AS piece))"
    long = long.select(*within, "l", "l_n", "about", F.expr(f"inline({windows.format(size.format('about'))})").alias("l_place", "piece"))
    edits, longer, moved = F.expr(f"l_n DIV {NEAR}"), F.col("l_n") - F.col("s_n"), F.col("l_place") - F.col("s_place")
    pieces_before = F.expr(f"s_place DIV {size.format('s_n')}")
    met = short.hint("merge").join(long, ["piece", "about", *within]).where(
        longer.between(0, edits) & (F.greatest(F.abs(moved), pieces_before) + F.abs(longer - moved) <= edits) & (F.col("s") != F.col("l"))
    )
    return met.select(F.least("s", "l").alias("a"), F.greatest("s", "l").alias("b")).distinct()


def near_titles(groups: DataFrame, *within: str) -> DataFrame:
    """Pairs of different titles that at most a fifth of the longer one's length in edits turns into each other.

    ``groups`` has columns ``id`` and ``title``, each title once.  Result: ``a``,
    ``b`` (ids, ``a < b``) and ``distance``.  Only titles that agree in the
    columns ``within`` are compared; each title then stands once for their values.

    Titles and pieces are joined by merging.  Spark judges their size by the file
    they come from, which is many times smaller, and would send all of them
    through the driver to every executor.
    """
    pairs = meeting_titles(groups, *within)
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(side), F.col("title").alias(f"title_{side}")).hint("merge"), side)
    allowed = f"greatest(char_length(title_a), char_length(title_b)) DIV {NEAR}"
    return pairs.select("a", "b", F.expr(f"levenshtein(title_a, title_b, CAST({allowed} AS INT))").alias("distance")).where("distance > 0")


def near_title_films(films: DataFrame) -> DataFrame:
    """Pairs of title groups whose titles are nearly the same: misspelt or decorated entries of one title.

    ``films`` has one row for each film.  Titles that differ in case, spacing or
    composition only make one group, named by its least film id.
    """
    named = films.select("movie_id", caseless_line_column("title").alias("title")).where(F.col("title") != "")
    groups = stored(named.groupBy("title").agg(F.min("movie_id").alias("id"), F.count("*").alias("films")), "title_groups")
    found = near_titles(groups)
    for side in ("a", "b"):
        found = found.join(groups.select(F.col("id").alias(side), F.col("films").alias(f"films_{side}")).hint("merge"), side)
    return found.select(F.col("a").alias("group_a"), F.col("b").alias("group_b"), "distance", "films_a", "films_b")


def film_works(films: DataFrame) -> DataFrame:
    """``films`` (one row each) with the work that each belongs to: ``movie_id, title, year, work_id, work_films``.

    Films of one year after 1900 with the same or nearly the same title are one
    work, also if only a chain of such titles joins them.  A work is named by its
    least film id.  Films without a title or such a year are works of their own.
    Films of equal title and year are counted as one entry before titles are compared.
    Tables that grow with the catalogue are joined by merging, as in ``near_titles``.
    """
    named = films.select("movie_id", "title", "year", caseless_line_column("title").alias("_key"))
    named = stored(named, "named_films")
    usable = named.where((F.col("_key") != "") & (F.col("year") > 1900))
    entries = stored(usable.groupBy("year", "_key").agg(F.min("movie_id").alias("id"), F.count("*").alias("films")), "title_entries")
    links = near_titles(entries.select("id", "year", F.col("_key").alias("title")), "year")
    chained = connected_components(links.select("a", "b"), "works").withColumnRenamed("node", "id").hint("merge")
    joined = entries.join(chained, "id", "left").select("year", "_key", F.coalesce("component", "id").alias("work_id"), "films")
    sizes = joined.groupBy("work_id").agg(F.sum("films").alias("work_films"))
    # Stored, as Spark splits a join on a very common title only if the other side is no aggregate.
    works = stored(joined.select("year", "_key", "work_id").join(sizes, "work_id"), "title_works").hint("merge")
    return named.join(works, ["year", "_key"], "left").select(
        "movie_id", "title", "year", F.coalesce("work_id", "movie_id").alias("work_id"), F.coalesce("work_films", F.lit(1)).alias("work_films")
    )


def newest_of_work(films: DataFrame, works: DataFrame) -> DataFrame:
    """One row for each work: ``work_id`` and the columns of its film that was crawled last, the least id among equals."""
    rows = films.join(works.select("movie_id", "work_id").hint("merge"), "movie_id")
    newest = F.max_by(F.struct(*films.columns), F.struct(F.col("crawled_at"), -F.col("movie_id")))
    return rows.groupBy("work_id").agg(newest.alias("_film")).select("work_id", "_film.*")
