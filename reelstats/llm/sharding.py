"""A uniform shuffle into shards of exact sizes, by a communication matrix.

Rows first lie in the partitions that a scan makes.  A random matrix says how
many rows each partition sends to each shard: its rows add up to the partition
sizes, its columns to the shard sizes, and it follows the hypergeometric law
that a shuffle of all rows would give.  Partitions permute their rows, deal
them out by their row of the matrix, and every shard permutes what it gets.
Only row counts reach the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, stored

SHARDS = 40
#: Rows of a shard that are put in order together, on average.
ROWS_IN_ORDER = 20_000
#: numpy draws from populations below this; more rows are dealt in several rounds.
MOST_DRAWN = 900_000_000


def communication_matrix(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    random = np.random.default_rng(seed)
    matrix: list[list[int]] = []
    done = at = 0
    while at < len(counts):
        end = at + 1
        while end < len(counts) and sum(counts[at : end + 1]) < MOST_DRAWN:
            end += 1
        total = sum(counts[at:end])
        # What each shard lacks until all shards hold equally many of the rows so far.
        left = np.array([(done + total + s) // shards - (done + s) // shards for s in range(shards)])
        for n in counts[at:end]:
            sent = random.multivariate_hypergeometric(left, n)
            left -= sent
            matrix.append(sent.tolist())
        done, at = done + total, end
    return matrix


def shuffle(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """All rows of ``docs`` with ``shard`` and ``slot``, which replace columns of those names.

    Every row gets a place of its own, whatever it holds: NULLs, repeats and
    empty texts are rows like any other.  Shard sizes differ by one row at most
    and slots count from zero without gaps.  The permuted rows are written once
    to the shared folder, so the counts stay true if executors are lost.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row")
    # The key comes from the row's place, not from what it holds, so that repeated rows part.
    mixed = docs.select(row, F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("key")).sortWithinPartitions("key")
    # The id's upper bits number the partition, the lower 33 the row in it.
    numbered = mixed.select("row", F.monotonically_increasing_id().alias("id"))
    local = stored(numbered.select("row", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "sharding")
    sizes = [(r["part"], r["count"]) for r in local.groupBy("part").count().orderBy("part").collect()]
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [{"part": part, "ends": np.cumsum(sent).tolist()} for (part, _), sent in zip(sizes, matrix, strict=True)]
    dealt = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(ends)), "array<struct<part: bigint, ends: array<bigint>>>")).alias("m")).select("m.*")
    sent = local.join(dealt, "part").select("row", F.size(F.filter("ends", lambda e: e <= F.col("at"))).alias("shard"), F.xxhash64("part", "at", F.lit(seed + 1)).alias("key"))
    # The order within a shard is that of a random key.  The key's upper bits cut a
    # shard into stretches of even size, which are ordered apart from each other.
    total = sum(n for _, n in sizes)
    bits = max(0, (total // shards // ROWS_IN_ORDER).bit_length())
    stretch = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    sent = sent.withColumn("stretch", stretch)
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "stretch").count().select("shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("key"))
    return sent.withColumn("place", place).join(starts, ["shard", "stretch"]).select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in one of 40 shards of equal row counts for every document, with the size and checksum of the text that arrived there."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.length(text) + 16).cast("long").alias("size")
    return shuffle(read_table(spark, data_dir, "documents")).select("doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
