"""Quality rules for documents, with repetition measured by suffix arrays.

The suffix array of a text's words puts equal passages next to each other; the
longest common prefixes of neighbours give all maximal repeated passages.  The
union of their spans says how much of a text is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import bytes_of, read_table, slices

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Repeated passages count from this many words on.
LEAST_REPEAT = 8
MIN_WORDS = 20
#: The largest share of words in repeated passages, and the longest single repeat, that are tolerated.
MAX_REPEATED, MAX_LONGEST = 0.30, 50


def repeated_spans(words: np.ndarray, least: int = LEAST_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest repeated passage at every position where one of ``least`` words or more begins.

    ``words`` are numbers; the last must occur only once.  ``least`` is a power
    of two.  Prefix doubling sorts the suffixes, and only those that still tie
    are sorted again, so texts without long repeats take few steps.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    tied = ~(new & np.append(new[1:], True))
    active = order[tied]
    while len(active):
        # A passage that ties never holds the last word, so active + width is within the text.
        first, second = rank[active], rank[active + width]
        order = np.lexsort((second, first))
        active, first, second = active[order], first[order], second[order]
        group = np.concatenate([[True], first[1:] != first[:-1]])
        new = group | np.concatenate([[True], second[1:] != second[:-1]])
        at = np.arange(len(active))
        start = np.maximum.accumulate(np.where(group, at, 0))
        rank = rank.copy()
        rank[active] = first + np.maximum.accumulate(np.where(new, at, 0)) - start
        levels.append(rank)
        width *= 2
        active = active[~(new & np.append(new[1:], True))]
    step = least.bit_length() - 1
    if len(levels) <= step:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    equal = np.flatnonzero(levels[step][suffixes[:-1]] == levels[step][suffixes[1:]])
    a, b = suffixes[equal], suffixes[equal + 1]
    common = np.zeros(len(equal), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a + common] == levels[k][b + common]
        common[same] += 1 << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    starts = np.flatnonzero(longest)
    return starts, longest[starts]


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts behind the rules, one array entry per text."""
    numbers: dict[bytes, int] = {}
    flat: list[int] = []
    sizes = []
    for text in texts:
        words = text.split()
        sizes.append(len(words))
        flat += [numbers.setdefault(w, len(numbers)) for w in words]
        flat.append(-1)
    counts = np.array(sizes, np.int64)
    ends = np.cumsum(counts + 1)
    of = np.repeat(np.arange(len(texts)), counts + 1)
    # Words of different texts differ, and each text ends with a word of its own.
    words = np.array(flat, np.int64) + 1 + of * (len(numbers) + 1)
    starts, lengths = repeated_spans(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    covered = np.cumsum(change[:-1]) > 0
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, of[starts], lengths)
    lines = [[line for line in t.split(b"\n") if line and not line.isspace()] for t in texts]
    return {
        "n_words": counts,
        "word_chars": np.array([len(t.translate(None, WHITE_SPACE).decode()) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.add.reduceat(covered, ends - counts - 1, dtype=np.int64),
        "longest_repeat": longest,
    }


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``; further columns are not read.

    ``base_failed`` marks texts that are too short or mostly repetition;
    ``kept`` also asks that no single passage of more than ``MAX_LONGEST`` words
    is repeated.  NULL and empty texts have no words and fail.  Rows never
    affect each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure(bytes_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(found[c]) for c in COLUMNS]], ["id", *COLUMNS])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} long" for c in COLUMNS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words"))
    return found.withColumn("base_failed", failed).select(
        F.col("id").alias(id_col), *COLUMNS[:-1], "base_failed", (~failed & (F.col("longest_repeat") <= MAX_LONGEST)).alias("kept"), "longest_repeat"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality(read_table(spark, data_dir, "documents"))
