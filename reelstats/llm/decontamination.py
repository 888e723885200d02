"""Documents that contain benchmark passages, also reworded ones.

Passages are cut into pieces as long as the windows that documents are read in.
Pieces and windows are compared in latent spaces: randomised singular value
decompositions of the pieces' TF-IDF vectors, with term weights counted over the
whole corpus.  A space has fewer dimensions than pieces, all of equal weight, and
words that the benchmark lacks vanish in it.  So a window that holds half of a
piece's words among new ones still points the same way.  Close windows are
candidates, confirmed by the longest common subsequence of words and, if
reworded, by the answer.  Exact copies are also looked up directly, by the rarest
word of each passage, so that none depends on the latent space.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import bytes_of, keep_rows, read_table, slices

WINDOW, STRIDE = 32, 8
#: Pieces that share a latent space, and the share of their weight that its dimensions keep.
PIECES, KEPT = 256, 0.9
#: The cosine from which a window is a candidate; for short passages, the share of them that it holds.
CANDIDATE = 0.55
#: The least share of a window's weight that must lie on words of the benchmark.
KNOWN = 0.25
#: Passages of fewer words lie whole in some window, where other words could hide them from the cosine.
SHORT = WINDOW - STRIDE + 2
#: Passages of fewer words must be found within a stretch three times as long as they are.
SCATTERED = 12
#: Shares of a passage's words, in order, that a copy and a reworded passage must have; the latter also needs the answer.
COPIED, REWORDED, ANSWERED = 0.8, 0.6, 0.8
#: Benchmark items that are searched at once.  More are searched in several passes.
ITEMS = 4_000

# ASCII letters become lower case; ASCII punctuation and controls separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case, cut at white space and ASCII punctuation."""
    return (text if text.isascii() else text.decode().lower().encode()).translate(_FOLD).split()


def common_words(passage: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence; one bit for each word of the passage."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in text:
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(passage) - row.bit_count()


def stretches(text: list[bytes], length: int) -> list[list[bytes]]:
    """Where to look for a passage of ``length`` words: all of ``text``, or for short ones parts that overlap.

    A few common words stand in order somewhere in most texts, which makes no copy.
    """
    if length >= SCATTERED:
        return [text]
    return [text[k : k + 3 * length] for k in range(0, max(1, len(text) - 2 * length), length)]


@dataclass
class Block:
    """At most ``PIECES`` pieces of passages in a latent space of their own."""

    of: np.ndarray  # number of each piece's passage
    rows: np.ndarray  # the basis row of each word of the vocabulary; 0 is any word that the block lacks
    basis: np.ndarray  # words of the block x latent; row 0 is zero
    points: np.ndarray  # pieces x latent
    sizes: np.ndarray  # squared lengths of the points
    least: float  # the least sum of squared word weights of a piece if they are short, else infinite


@dataclass
class Index:
    """Benchmark passages in latent spaces; small enough to send to every executor (bounded by ``ITEMS``)."""

    items: list  # ids
    passages: list[list[bytes]]
    answers: list[list[bytes]]
    vocabulary: dict[bytes, int]  # from 1; 0 is any other word
    weights: np.ndarray  # inverse document frequencies
    blocks: list[Block]
    anchors: dict[int, list[tuple[int, int]]]  # rarest words of passages, with passage number and place


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of texts, and of those that hold each word of ``vocabulary``; tasks send sums only."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        total = 0
        for batch in slices(batches):
            total += batch.num_rows
            for text in bytes_of(batch.column(0)):
                counts.update(shared.value.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array([b"", *counts], pa.binary()), pa.array([total, *counts.values()], pa.int64())], ["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r["word"]): r["n"] for r in rows}
    return found.pop(b"", 0), found


def latent_space(spark: SparkSession, pieces: list[list[int]], weights: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of the pieces' TF-IDF matrix, each divided by its singular value, and the pieces as points.

    Each task multiplies its rows with a random test matrix and back, so the
    sum over tasks is the matrix's Gram product with it.  That gives a small space,
    in which the decomposition is completed.
    """
    test = np.random.default_rng(seed).normal(size=(len(weights), min(len(pieces), len(weights))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(test)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                row = weights[ids]
                np.add.at(total, ids, row[:, None] * (row @ test[ids]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["product"])

    rows = spark.createDataFrame([(p,) for p in pieces], "ids array<int>").repartition(4)
    product = sum(np.frombuffer(r["product"]).reshape(test.shape) for r in rows.mapInArrow(run, "product binary").toLocalIterator())
    space, _ = np.linalg.qr(product)
    points, values, turn = np.linalg.svd(np.stack([weights[ids] @ space[ids] for ids in pieces]), full_matrices=False)
    kept = int(np.searchsorted(np.cumsum(values**2), KEPT * (values**2).sum())) + 1
    return (space @ (turn[:kept].T / values[:kept])).astype(np.float32), points[:, :kept].astype(np.float32)


def pieces_of(length: int) -> list[tuple[int, int]]:
    """Where to cut a passage: parts as long as a window, overlapping by half."""
    starts = range(0, max(1, length - WINDOW // 2), WINDOW // 2)
    return [(max(0, min(k, length - WINDOW)), min(length, k + WINDOW)) for k in starts]


def build_index(docs: DataFrame, items: list[tuple]) -> Index:
    """An index of ``(id, text, answer)`` items, with word weights from all of ``docs``.

    Without an answer, the item's last sentence has to do, or its end if that is
    longer than a fifth of the item.  Long items are cut
    into passages that overlap by half.  Items without a word are left out.
    """
    found = []
    for name, text, answer in items:
        words = words_of((text or "").encode())
        sentences = [part for s in re.split(r"[.!?\n]+", text or "") if (part := words_of(s.encode()))]
        last = words_of(answer.encode()) if answer else sentences[-1][-max(1, len(words) // 5) :] if sentences else []
        for start in range(0, max(1, len(words) - WINDOW), 2 * WINDOW):
            if part := words[start : start + 4 * WINDOW]:
                found.append((name, part, last))
    names, passages, answers = ([f[k] for f in found] for k in range(3))
    vocabulary = {w: i for i, w in enumerate(sorted({w for p in passages for w in p}), 1)}
    total, counts = document_frequencies(docs, set(vocabulary))
    weights = np.log((total + 1) / (np.array([total, *[counts.get(w, 0) for w in vocabulary]]) + 0.5)).clip(0.01)
    weights[0] = np.sqrt(np.mean(weights[1:] ** 2)) if vocabulary else 1.0
    numbers = [[vocabulary[w] for w in p] for p in passages]
    anchors: dict[int, list[tuple[int, int]]] = {}
    for k, ids in enumerate(numbers):
        place = int(np.argmax(weights[ids]))
        anchors.setdefault(ids[place], []).append((k, place))
    blocks = []
    for short in (True, False):
        pieces = [(k, ids[a:b]) for k, ids in enumerate(numbers) if (len(ids) < SHORT) == short for a, b in pieces_of(len(ids))]
        for part in batched(pieces, PIECES):
            words = np.unique(np.concatenate([ids for _, ids in part]))
            rows = np.zeros(len(weights), np.int32)
            rows[words] = np.arange(1, len(words) + 1)
            own = np.append(0.0, weights[words])
            basis, points = latent_space(docs.sparkSession, [rows[ids].tolist() for _, ids in part], own)
            basis[0] = 0
            least = min((weights[ids] ** 2).sum() for _, ids in part) if short else np.inf
            blocks.append(Block(np.array([k for k, _ in part]), rows, basis, points, (points**2).sum(axis=1), least))
    return Index(names, passages, answers, vocabulary, weights, blocks, anchors)


def exact_copies(words: list[list[bytes]], ids: np.ndarray, index: Index) -> Iterator[tuple[int, int]]:
    """Text and passage numbers of all passages that stand unchanged in a text."""
    rare = np.zeros(len(index.weights), bool)
    rare[list(index.anchors)] = True
    ends = np.cumsum([len(w) for w in words])
    for at in np.flatnonzero(rare[ids]).tolist():
        text = int(np.searchsorted(ends, at, side="right"))
        here = at - int(ends[text]) + len(words[text])
        for number, place in index.anchors[int(ids[at])]:
            passage = index.passages[number]
            if here >= place and words[text][here - place : here - place + len(passage)] == passage:
                yield text, number


def search(texts: list[bytes], index: Index) -> list[tuple[int, int, float, float]]:
    """Confirmed matches: text number, passage number, cosine and share of common words."""
    words = [words_of(t) for t in texts]
    ends = np.cumsum([len(w) for w in words])
    ids = np.fromiter(map(index.vocabulary.get, chain.from_iterable(words), repeat(0)), np.int32, int(ends[-1]))
    found: dict[tuple[int, int], tuple[float, float]] = {copy: (1.0, 1.0) for copy in exact_copies(words, ids, index)}
    weights = index.weights[ids]
    energy = weights**2
    every = np.concatenate([[0.0], np.cumsum(energy)])
    firsts = [np.append(np.arange(end - len(w), end - WINDOW, STRIDE), max(end - len(w), end - WINDOW)) for w, end in zip(words, ends.tolist(), strict=True) if w]
    if not firsts:
        return []
    of = np.repeat(np.flatnonzero([len(w) > 0 for w in words]), [len(f) for f in firsts])
    first = np.concatenate(firsts)
    last = np.minimum(first + WINDOW, ends[of])
    total = every[last] - every[first]
    for block in index.blocks:
        rows = block.rows[ids]
        known = np.concatenate([[0.0], np.cumsum(np.where(rows > 0, energy, 0))])
        near = np.flatnonzero(known[last] - known[first] >= KNOWN * np.minimum(total, block.least))
        for part in np.array_split(near, -(-len(near) // 256)) if len(near) else []:
            point = np.array([weights[a:b] @ block.basis[rows[a:b]] for a, b in zip(first[part], last[part], strict=True)])
            product = point @ block.points.T
            cosine = product / np.sqrt((point**2).sum(axis=1)[:, None] * block.sizes + 1e-12)
            close = cosine >= CANDIDATE
            if block.least < np.inf:
                close |= product >= CANDIDATE * block.sizes
            for i, j in zip(*np.nonzero(close), strict=True):
                text, number = int(of[part[i]]), int(block.of[j])
                if found.get((text, number), (0, 0))[1] >= COPIED:
                    continue
                passage, answer = index.passages[number], index.answers[number]
                start = int(first[part[i]] - ends[text]) + len(words[text])
                around = words[text][max(0, start - len(passage)) : start + WINDOW + len(passage)]
                for stretch in stretches(around, len(passage)):
                    share = common_words(passage, stretch) / len(passage)
                    if share >= COPIED or share >= REWORDED and common_words(answer, stretch) >= ANSWERED * len(answer):
                        best = found.get((text, number), (0.0, 0.0))
                        found[text, number] = (max(best[0], float(cosine[i, j])), max(best[1], share))
    return [(*key, *value) for key, value in sorted(found.items())]


def _indexes(docs: DataFrame, benchmark: DataFrame, answer_col: str | None) -> Iterator[Index]:
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select("item_id", F.col("text").cast("string"), answer).toLocalIterator()
    for block in batched(items, ITEMS):
        yield build_index(docs, [tuple(r) for r in block])


def matches(docs: DataFrame, benchmark: DataFrame, answer_col: str | None = None) -> DataFrame:
    """``doc_id, item_id, cosine, common_share`` for each document and benchmark item it contains.

    ``benchmark`` has ``item_id``, ``text`` and perhaps an answer column.
    Documents without a match have no row; NULL and empty texts never match, and
    rows that repeat are reported as often.
    """
    rows = docs.select("doc_id", "text")
    kinds = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    found = docs.sparkSession.createDataFrame([], f"{kinds}, cosine double, common_share double")
    for index in _indexes(docs, benchmark, answer_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                hits: dict[tuple, tuple[float, float]] = {}
                for text, passage, cosine, share in search(bytes_of(batch.column(1)), shared.value):
                    key = (text, shared.value.items[passage])
                    hits[key] = max(hits.get(key, (0.0, 0.0)), (cosine, share))
                columns = [batch.column(0).take(pa.array([t for t, _ in hits], pa.int64())), pa.array([i for _, i in hits], benchmark_type), *[pa.array([v[k] for v in hits.values()], pa.float64()) for k in (0, 1)]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "cosine", "common_share"])

        benchmark_type = pa.string() if dict(benchmark.dtypes)["item_id"] == "string" else pa.int64() if dict(benchmark.dtypes)["item_id"] == "bigint" else pa.int32()
        found = found.unionByName(rows.mapInArrow(run, found.schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, answer_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, with all their columns."""
    at = docs.columns.index("text")
    for index in _indexes(docs, benchmark, answer_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batch: pa.RecordBatch, shared=shared) -> np.ndarray:
            kept = np.ones(batch.num_rows, bool)
            kept[[text for text, *_ in search(bytes_of(batch.column(at)), shared.value)]] = False
            return kept

        docs = keep_rows(docs, lambda clean=clean: clean)
    return docs


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
