"""How document filters overlap, for every order in which they could be applied.

What a filter removes depends on the filters before it.  The sets of filters
that have run form a lattice: an order is a path from the empty set to the full
one, and each edge adds one filter.  What an edge removes depends only on the
set before it, so all orders are answered from the edges.  Counting the paths
that reach an edge and those that leave it gives the edge's weight in a sum over
all orders, from which Shapley values follow.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, stored

#: Orders are listed one by one, so their number must stay small.
MOST_FILTERS = 7
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
WHITE_SPACE, SYMBOLS = r"[\x20\x09-\x0D]+", r"[#$%&*|]"


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters (a bit mask): orders that lead to it, and orders that lead on from it to the full set."""
    sets = range(1 << filters)
    reaching, leaving = [0] * len(sets), [0] * len(sets)
    reaching[0] = leaving[-1] = 1
    for s in sets[1:]:
        reaching[s] = sum(reaching[s ^ 1 << f] for f in range(filters) if s >> f & 1)
    for s in reversed(sets[:-1]):
        leaving[s] = sum(leaving[s | 1 << f] for f in range(filters) if not s >> f & 1)
    return reaching, leaving


def edges(counts: DataFrame, filters: int, measures: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes after each set of others, per ``part``.

    ``counts`` has columns ``part``, ``fails`` (bit mask of the filters that
    documents fail), ``docs`` and one sum per name in ``measures``.  The result
    has a row for every part, ``filter`` and ``before`` (bit mask of the filters
    that have run), zeros included: documents ``kept`` after the filter,
    ``removed`` by it, ``redundant`` (failing it, but removed before),
    ``unique_fails`` (failing nothing else), the removed documents' measures, and
    ``shapley``, the filter's removals summed over all orders.
    """
    reaching, leaving = path_counts(filters)
    bit, fails, before = F.expr("shiftleft(1, filter)"), F.col("fails"), F.col("before")
    after = before.bitwiseOR(bit)
    # Each part has at most one row for every set of failed filters here.
    rows = counts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", *measures)])
    rows = rows.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(filters - 1))))
    rows = rows.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1)))).where(before.bitwiseAND(bit) == 0)
    failing = fails.bitwiseAND(bit) != 0
    here = failing & (fails.bitwiseAND(before) == 0)

    def total(condition: Column, value: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    found = rows.groupBy("part", "filter", "before").agg(
        total(fails.bitwiseAND(after) == 0).alias("kept"),
        total(here).alias("removed"),
        total(failing & ~here).alias("redundant"),
        total(fails == bit).alias("unique_fails"),
        *[total(here, m).alias(m) for m in measures],
    )
    paths = F.lit(reaching)[before] * F.lit(leaving)[after]
    return found.withColumn("shapley", F.sum(F.col("removed") * paths).over(Window.partitionBy("part", "filter")))


def by_order(lattice: DataFrame, names: str) -> DataFrame:
    """The rows of ``edges`` for every order of the filters: ``filter_order`` spells it with the letters of ``names``, ``step`` counts from 1."""
    orders = [("".join(names[f] for f in o), k + 1, f, sum(1 << g for g in o[:k])) for o in permutations(range(len(names))) for k, f in enumerate(o)]
    # One row for each order and step, a number set by MOST_FILTERS and not by the data.
    table = lattice.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    return lattice.join(F.broadcast(table), ["filter", "before"])


def repeated_as_failed(rows: DataFrame, bit: int, measures: tuple[str, ...] = ()) -> DataFrame:
    """Counts by ``part`` and ``fails``, with ``bit`` added to ``fails`` for each text seen with a smaller id.

    ``rows`` has ``id, text_key, part, fails`` and the measures.  Copies are
    summed per text and part, all as failing; then each text's first row is
    moved to those that pass.  So no group of copies is ever gathered or joined.  Among rows
    of the same id the first by part counts; rows without an id come last.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "part", "fails", *measures)).alias("first")
    sums = [F.count("*").alias("docs"), *[F.sum(m).alias(m) for m in measures]]
    texts = stored(rows.groupBy("text_key", "part", "fails").agg(*sums, first), "filter_audit")
    failed = F.col("fails").bitwiseOR(F.lit(bit))
    firsts = texts.groupBy("text_key").agg(F.min("first").alias("first")).select("first.*", F.explode(F.array(F.lit(-1), F.lit(1))).alias("docs"))
    moved = firsts.select("part", F.when(F.col("docs") < 0, failed).otherwise(F.col("fails")).alias("fails"), "docs", *[(F.col("docs") * F.col(m)).alias(m) for m in measures])
    return texts.select("part", failed.alias("fails"), "docs", *measures).unionByName(moved)


def failures(docs: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """``id``, ``part``, a key of the text and the set of ``conditions`` that hold, as a bit mask, for every row of ``docs``.

    ``docs`` has ``id, part, text`` and what the SQL ``conditions`` need.  A condition that is NULL doesn't hold.
    """
    fails = F.lit(0)
    for k, condition in enumerate(conditions.values()):
        fails = fails + F.when(F.expr(condition), 1 << k).otherwise(0)
    return docs.select("id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), fails.alias("fails"))


def with_labels(rows: DataFrame, labels: DataFrame, names: dict[str, Column]) -> DataFrame:
    """``rows`` with a 0/1 column for each condition on the row of ``labels`` with their id; 0 without such a row.

    Rows without an id match nothing; they are dealt out by their text instead
    of meeting in one task.  If ``labels`` repeats an id, one row that holds is enough.
    """
    flags = labels.groupBy("doc_id").agg(*[F.max(F.when(c, 1).otherwise(0)).alias(n) for n, c in names.items()])
    flags = flags.withColumnRenamed("doc_id", "id").withColumn("spread", F.lit(0).cast("long"))
    spread = F.when(F.col("id").isNull(), F.xxhash64("text_key")).otherwise(0)
    found = rows.withColumn("spread", spread).join(flags, ["id", "spread"], "left")
    return found.select(*rows.columns, *[F.coalesce(n, F.lit(0)).alias(n) for n in names])


def audit(rows: DataFrame, names: str, repeats: str = "", measures: tuple[str, ...] = ()) -> DataFrame:
    """Every filter's effect at every step of every order, per part: the columns of ``edges`` and ``by_order``.

    ``rows`` comes from ``failures``, with 0/1 columns for ``measures``;
    ``names`` has a letter for each condition.  ``repeats`` may name one more
    filter, which a text fails if a row of smaller id has it too.  Every row
    counts, also repeated ones and those with NULLs; an empty table gives no rows.
    """
    if len(names + repeats) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited in all orders")
    if repeats:
        counts = repeated_as_failed(rows, 1 << len(names), measures)
    else:
        counts = rows.withColumn("docs", F.lit(1))
    return by_order(edges(counts, len(names + repeats), measures), names + repeats)


#: Filters on a text and its ``words``: A few words, B mostly repeated words, C many capitals, D symbols of markup or code.
CONDITIONS = {
    "A": f"size(words) < {MIN_WORDS}",
    "B": f"100 * size(array_distinct(words)) < {MIN_DISTINCT_PERCENT} * size(words)",
    "C": f"100 * length(regexp_replace(text, '[^A-Z]+', '')) > {MAX_CAPITALS_PERCENT} * length(text)",
    "D": f"text rlike '{SYMBOLS}'",
}


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of ``CONDITIONS`` and E, repeated texts, for every source, with the good and toxic documents that each step loses."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    # White space at either end leaves an empty piece, which is no word.
    docs = docs.withColumn("words", F.filter(F.split("text", WHITE_SPACE), lambda w: w != ""))
    labels = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    rows = with_labels(failures(docs, CONDITIONS), read_table(spark, data_dir, "labels"), labels)
    return audit(rows, "".join(CONDITIONS), "E", tuple(labels)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
