"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles of a text.  Documents are linked when few bits differ.  To find
the links without comparing all pairs, fingerprints are cut into segments: two
fingerprints with at most ``d`` different bits must agree in one of ``m``
segments up to ``d // m`` bits.  So each fingerprint is stored once per segment
and looks up the small Hamming ball around its own segment value; matches are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import bytes_of, read_table, slices, stored
from reelstats.operators.components import connected_components

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; zero if it has no word.

    ASCII letters count as lower case.  A text of fewer words than a shingle is
    one shingle; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)])
    # How often each byte value stands at each of the eight places says how often each bit is set.
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(table[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(table)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and its text's ``fingerprint`` as a signed long, one row per input row; NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in bytes_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _ball(width: int, radius: int) -> list[int]:
    """Masks of all changes of up to ``radius`` bits in ``width`` bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _lookups(part: Column, segment: int, ball: list[int]) -> Column:
    """The segment values around ``part`` that are not below it."""
    near = F.array(*[part.bitwiseXOR(F.lit(mask)) for mask in ball])
    return F.transform(F.filter(near, lambda v: v >= part), lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value")))


def segments_for(count: int, max_bits: int) -> int:
    """The number of segments with the fewest lookups and random matches for so many fingerprints.

    More fingerprints need longer and so fewer segments, else ever more of them would agree in one by chance.
    """

    def work(segments: int) -> float:
        width, radius = 64 // segments, max_bits // segments
        return segments * sum(comb(width, r) for r in range(radius + 1)) * (1 + count / 2**width)

    return min(range(2, max_bits + 2), key=work)


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int | None = None) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints in ``prints.fingerprint`` that differ in at most ``max_bits`` bits.

    A pair may come more than once.  Of two values that differ in a segment, the
    one with the lower segment value looks up the other, which halves the work.
    The number of ``segments`` follows the number of fingerprints by default.
    """
    segments = segments or segments_for(prints.count(), max_bits)
    edges = np.linspace(0, 64, segments + 1).astype(int).tolist()
    table, asked = [], []
    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        table.append(F.struct(F.lit(k).alias("segment"), part.alias("value")))
        asked.append(_lookups(part, k, _ball(high - low, max_bits // segments)))
    stored_values = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*table)).alias("key"))
    lookups = prints.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*asked)).alias("key"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return lookups.select("a", "key.*").join(stored_values.select("b", "key.*"), ["segment", "value"]).where((F.col("a") != F.col("b")) & (differ <= max_bits)).select("a", "b")


def spanning_links(pairs: DataFrame) -> DataFrame:
    """Pairs that connect the same fingerprints as ``pairs``, of which each task returns fewer than it has seen fingerprints.

    A group of many different near copies is linked by very many pairs, which need not be stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := above.setdefault(x, x)) != x:
                above[x] = x = above[up]
            return x

        for batch in batches:
            kept = []
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (x := root(a)) != (y := root(b)):
                    above[x] = y
                    kept.append((a, b))
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept, strict=True)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the least id that can be reached over links, the row's
    own included.  Equal texts share a fingerprint, so only distinct
    fingerprints are indexed and linked, however many copies there are.  NULL
    and wordless texts have fingerprint zero and are linked like any other.
    Rows that repeat come back as often; a row with a NULL id gets the component
    of its text, NULL if all rows of the component lack an id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(fingerprints(rows, shingle_words, "id"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct_fingerprints")
    member = connected_components(spanning_links(links(distinct, max_bits)), "near_duplicates").withColumnRenamed("node", "fingerprint")
    first = distinct.join(member, "fingerprint").groupBy("component").agg(F.min("least").alias("first"))
    linked = member.join(first, "component").select("fingerprint", "first")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "least").alias("component_id"))
    # Spark splits the rows of a fingerprint that very many texts share only if the other side is no aggregate.
    named = stored(named, "named_fingerprints")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without those whose component holds a smaller ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays.  Rows without an id can't be
    told apart and all stay.  Only texts of repeated ids are put in order.
    """
    found = near_duplicates(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    later = F.bool_or(F.col("doc_id") != F.col("component_id")).alias("later")
    marks = found.groupBy("doc_id").agg(later, F.count("*").alias("rows")).where("later OR rows > 1")
    marks = stored(marks, "near_duplicate_marks")
    once = docs.where("doc_id IS NOT NULL").join(marks, "doc_id", "left_anti")
    repeated = docs.join(marks.where("NOT later").select("doc_id"), "doc_id", "left_semi")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    firsts = repeated.select("doc_id", row, place.alias("place")).where("place = 1").select("row.*")
    return once.select(*[F.col(f"`{c}`") for c in docs.columns]).union(firsts).union(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the first document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
