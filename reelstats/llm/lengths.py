"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are aggregated by encoded length.  Sums over longer lengths then say,
for any limit, how many documents fit, how many tokens remain when longer ones
are cut, and where the quantiles lie, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.bpe import RANK_FILE, encode
from reelstats.llm.common import read_table, stored, tokenizer_file

#: Neighbouring lengths that are summed in one task.
BLOCK = 4096


def histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length; NULL and empty texts have length 0."""
    tokens = encode(docs, ranks).select((F.length("ids") / 4).cast("long").alias("n_tokens"))
    return tokens.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def by_limit(lengths: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit, exact totals over all documents.

    ``n_docs`` have that length, ``docs_longer`` and ``tokens_longer`` belong to
    longer documents, ``tokens_truncated`` is the corpus size after cutting all
    documents to the limit, and ``share_fitting`` the part of documents that the
    limit leaves whole (so a quantile is the first length that reaches it).
    Between two lengths, totals follow from the smaller one: each longer
    document adds one token per step.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    rows = lengths.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = blocks.select(
        "block",
        *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")],
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(later, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_after") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return found.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_truncated"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_fitting"),
        "all_tokens",
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every context limit over all documents."""
    return by_limit(stored(histogram(read_table(spark, data_dir, "documents"), tokenizer_file(RANK_FILE)), "lengths"))
