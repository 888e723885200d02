"""Score texts with a word bigram model by deleted interpolation.

The chance of a word is a mixture of how often it follows the word before, how
often it occurs at all, and an even chance.  The mixture depends on how frequent
the word before is; its weights are learned by expectation-maximisation on
counts from which the scored stretch of the corpus has been deleted.

No task needs the whole model.  Documents are dealt into chunks.  A chunk sends
each distinct word and word pair once, as a hash, to the shard that sums it over
the corpus, and gets the sums back in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import bytes_of, id_bucket, read_table, stored

#: Text in a chunk, and the least number of chunks, so that little text is deleted at once.
CHUNK_BYTES, LEAST_CHUNKS = 4 << 20, 16
#: Context frequencies fall into buckets by powers of two, the last of which is open.
BUCKETS = 24
#: One chunk in so many is deleted to learn the mixture weights.
DELETED = 8
EM_STEPS = 50
#: Resolution of the probabilities that the weights are learned from: steps per factor of ten, and steps.
STEPS, RANGE = 10, 100
CACHE_ENTRIES = 1_000_000
_END = np.uint64(xxhash.xxh64_intdigest(b""))


def pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on: Spark compresses ascending keys and small counts much better so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = Hashes()


@dataclass
class Tokens:
    """Hashed tokens of a chunk and its distinct keys; every text ends with one end token."""

    sizes: np.ndarray
    words: np.ndarray  # distinct word keys, ascending
    word_at: np.ndarray  # each token's place among them
    pairs: np.ndarray
    pair_at: np.ndarray
    context_at: np.ndarray  # place of the word before each token
    word_counts: np.ndarray  # in training texts of this chunk
    pair_counts: np.ndarray


def tokens_of(texts: list[bytes], train: np.ndarray) -> Tokens:
    split = [t.lower().split() for t in texts]
    sizes = np.array([len(w) + 1 for w in split], np.int64)
    flat = np.full(sizes.sum(), _END, np.uint64)
    inside = np.ones(len(flat), bool)
    inside[np.cumsum(sizes) - 1] = False
    flat[inside] = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(split)), np.uint64, int(inside.sum()))
    before = np.concatenate([[_END], flat[:-1]])
    pair = (before * np.uint64(0x9E3779B97F4A7C15)) ^ flat
    pair = (pair ^ (pair >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    words, word_at = np.unique(flat, return_inverse=True)
    pairs, pair_at = np.unique(pair ^ (pair >> np.uint64(29)), return_inverse=True)
    weight = np.repeat(train, sizes)
    context_at = np.concatenate([[np.searchsorted(words, _END)], word_at[:-1]])
    counts = [np.bincount(at, weight, len(keys)).astype(np.uint32) for at, keys in ((word_at, words), (pair_at, pairs))]
    return Tokens(sizes, words, word_at, pairs, pair_at, context_at, *counts)


def _requests(shards: int):
    """Distinct keys of a chunk, cut by key range; one row for each shard."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found = tokens_of(bytes_of(table["text"]), np.array(table["train"], bool))
        edges = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
        columns = []
        for keys, counts in ((found.words, found.word_counts), (found.pairs, found.pair_counts)):
            at = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            columns += [[pack(x[a:b]) for a, b in zip(at, at[1:], strict=False)] for x in (keys, counts)]
        chunk = table["chunk"][0].as_py()
        rows = pa.table({"shard": pa.array(range(shards), pa.int32()), "chunk": pa.array([chunk] * shards, pa.int32()), **{n: pa.array(c, pa.binary()) for n, c in zip(("words", "word_counts", "pairs", "pair_counts"), columns, strict=True)}})
        return rows.filter(pa.array([bool(w or p) for w, p in zip(columns[0], columns[2], strict=True)]))

    return run


def _answers(table: pa.Table) -> pa.Table:
    """Sums over all chunks, in the order in which each chunk asked."""
    out, known, tokens = [], 0, 0
    for name in ("word", "pair"):
        parts = [unpack(x, np.uint64) for x in table[f"{name}s"].to_pylist()]
        counts = np.concatenate([unpack(x, np.uint32) for x in table[f"{name}_counts"].to_pylist()])
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(at, counts, len(keys)).astype(np.uint64)
        if name == "word":
            known, tokens = int((sums > 0).sum()), int(sums.sum())
        ends = np.cumsum([len(p) for p in parts])[:-1]
        out.append(pa.array([pack(x) for x in np.split(sums[at], ends)], pa.binary()))
    rest = [0] * (table.num_rows - 1)
    # The shard's totals stand on its first row only, so that they can be summed.
    return pa.table({"chunk": table["chunk"], "shard": table["shard"], "word_sums": out[0], "pair_sums": out[1], "known": pa.array([known, *rest], pa.int64()), "tokens": pa.array([tokens, *rest], pa.int64())})


def _sums(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    answers = answers.sort_by("shard")
    return tuple(np.concatenate([unpack(x, np.uint64) for x in answers[f"{n}_sums"].to_pylist()]).astype(np.float64) for n in ("word", "pair"))


def _estimates(t: Tokens, words: np.ndarray, pairs: np.ndarray, total: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: the bucket of its context, and its pair and single-word likelihood."""
    context = words[t.context_at]
    bucket = np.minimum(np.ceil(np.log2(context + 1)).astype(int), BUCKETS - 1)
    # The end of the corpus has no successor, so a context can be seen less often than it is followed.
    return bucket, np.minimum(pairs[t.pair_at] / np.maximum(context, 1), 1.0), words[t.word_at] / max(total, 1)


def _place(chance: np.ndarray) -> np.ndarray:
    """Step of a probability on a logarithmic scale; 0 for impossible."""
    return np.where(chance > 0, np.clip(RANGE + np.floor(STEPS * np.log10(np.maximum(chance, 1e-300))), 1, RANGE), 0).astype(int)


def _deleted_counts(tokens: int):
    """How often held-out tokens have each combination of bucket and likelihoods, without the chunk's own counts."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        t = tokens_of(bytes_of(docs["text"]), np.array(docs["train"], bool))
        words, pairs = _sums(answers)
        bucket, two, one = _estimates(t, words - t.word_counts, pairs - t.pair_counts, tokens - t.word_counts.sum())
        use = np.repeat(np.array(docs["train"], bool), t.sizes)
        cell = ((bucket * (RANGE + 1) + _place(two)) * (RANGE + 1) + _place(one))[use]
        cells, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "n": pa.array(n, pa.int64())})

    return run


def mixture_weights(cells: np.ndarray, counts: np.ndarray, even: float) -> np.ndarray:
    """Weights of pair, single-word and even chance for each bucket, by expectation-maximisation."""
    scale = np.concatenate([[0.0], 10 ** ((np.arange(1, RANGE + 1) - RANGE + 0.5) / STEPS)]).clip(max=1.0)
    side = RANGE + 1
    weights = np.full((BUCKETS, 3), 1 / 3)
    bucket = cells // side**2
    chances = np.stack([scale[cells // side % side], scale[cells % side], np.full(len(cells), even)], 1)
    for _ in range(EM_STEPS):
        share = weights[bucket] * chances
        share *= (counts / share.sum(1))[:, None]
        # One token of each kind is added, so that no weight becomes zero.
        sums = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], 1) + 1
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _scores(weights: np.ndarray, tokens: int, known: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        t = tokens_of(bytes_of(docs["text"]), np.array(docs["train"], bool))
        words, pairs = _sums(answers)
        bucket, two, one = _estimates(t, words, pairs, tokens)
        chance = (weights[bucket] * np.stack([two, one, np.full(len(one), 1 / (known + 1))], 1)).sum(1)
        count, first = words[t.word_at], np.cumsum(t.sizes) - t.sizes
        base = np.log10((count + 1) / (tokens + known + 1))
        add = np.add.reduceat
        return pa.table({"id": docs["id"], "train": docs["train"], "n_tokens": pa.array(t.sizes), "n_known": pa.array(add((count > 0).astype(np.int64), first)), "base_score": pa.array(add(base, first)), "score": pa.array(add(np.log10(chance), first))})

    return run


def score(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of those for which ``train`` holds.

    Returns ``id_col, train, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities.  ``base_score`` is that of single words with
    one added to each count.  NULL and empty texts consist of an end token.
    Repeated rows count as often as they occur.  Without training rows all words
    have an even chance.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int"))
    asked = dealt.groupBy("chunk").applyInArrow(_requests(chunks), "shard int, chunk int, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = asked.groupBy("shard").applyInArrow(_answers, "chunk int, shard int, word_sums binary, pair_sums binary, known long, tokens long")
    answers = stored(answers, "language_model")
    known, tokens = (x or 0 for x in answers.agg(F.sum("known"), F.sum("tokens")).first())
    sums = answers.select("chunk", "shard", "word_sums", "pair_sums")
    held = F.col("chunk") % DELETED == 0
    cells = dealt.where(held).groupBy("chunk").cogroup(sums.where(held).groupBy("chunk")).applyInArrow(_deleted_counts(tokens), "cell long, n long")
    # At most one row for each combination of bucket and steps.
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = mixture_weights(np.array([r["cell"] for r in found], int), np.array([r["n"] for r in found], float), 1 / (known + 1))
    kind = rows.schema["id"].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(_scores(weights, tokens, known), f"id {kind}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    found = score(read_table(spark, data_dir, "documents"), id_bucket("doc_id", 7) != 2)
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
