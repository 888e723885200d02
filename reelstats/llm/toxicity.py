"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, so a misspelling or an inflected
form that training never saw shares most of its vectors with a known word.  The
vectors of all n-grams of a text are averaged and a linear softmax gives the
class.  Embeddings and softmax are trained together with numpy on a bounded
sample of labelled documents; every document is then scored on the executors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import bytes_of, id_bucket, keep_rows, read_table, slices

#: Slots for hashed n-grams, and the lengths (in bytes, with word marks) that are used.
BUCKETS, SIZES = 1 << 16, (3, 4, 5)
DIMENSIONS, EPOCHS, BATCH, RATE, DECAY = 8, 8, 64, 0.05, 3e-2
#: Small samples are gone through more often, to make this many updates.
LEAST_UPDATES = 400
#: The most labelled documents of each class that a model is fitted on.
SAMPLE_PER_CLASS = 3000
#: Averages of n-grams are small numbers; they are scaled up before the softmax.
SCALE = 200.0
#: Empty words that join every average, so that a text of few words needs stronger evidence.
SMOOTHING = 8
CACHE_ENTRIES = 200_000

# Upper-case ASCII letters become lower case; punctuation and controls separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def subwords(word: bytes) -> list[int]:
    """Slots of the word's n-grams, and of the whole word."""
    marked = b"<" + word + b">"
    grams = [marked[i : i + n] for n in SIZES for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g) % BUCKETS for g in [*grams, marked]]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a text's averaged n-gram bag.  Each distinct word counts once, so repeats carry no weight."""
    words = set(words_of(text))
    slots = [subwords(w) for w in words]
    if not slots:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    weights = np.repeat([1 / len(s) for s in slots], [len(s) for s in slots])
    total = np.bincount(np.concatenate(slots), weights / (len(words) + SMOOTHING), BUCKETS)
    used = np.flatnonzero(total)
    return used.astype(np.int32), total[used].astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], weights: tuple[float, float] = (1.0, 1.0), seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return what each slot adds to the log odds of class 1, and the bias.

    ``weights`` are the classes' weights in the loss.  Without rows of both
    classes the model says the one class it saw, or even odds.
    """
    labels = np.array([y for *_, y in rows], int)
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS, np.float32), float(8 * labels[0] - 4) if len(labels) else 0.0
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (DIMENSIONS, BUCKETS)).astype(np.float32)
    out, bias = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    share = np.array(weights) * np.bincount(labels)
    bias[:] = np.log(share / share.sum())
    seen, seen_out = np.full_like(embed, 1e-6), np.full_like(out, 1e-6)
    rows = [(s, v, y) if len(s) else (np.zeros(1, np.int32), np.zeros(1, np.float32), y) for s, v, y in rows]
    epochs = max(EPOCHS, LEAST_UPDATES * BATCH // len(rows))
    for epoch in range(epochs):
        order = random.permutation(len(rows))
        rate = RATE * (1 - epoch / epochs)
        for batch in np.array_split(order, -(-len(order) // BATCH)):
            sizes = [len(rows[i][0]) for i in batch]
            slots = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch]) * SCALE
            begins = np.cumsum([0, *sizes[:-1]])
            hidden = np.stack([np.add.reduceat(e[slots] * value, begins) for e in embed], 1)
            logits = hidden @ out + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= np.array(weights, np.float32)[labels[batch], None] / len(batch)
            # Adagrad steps for both layers.
            down, back = hidden.T @ error, error @ out.T
            seen_out += down**2
            out -= rate * down / np.sqrt(seen_out)
            bias -= rate * error.sum(0)
            for k in range(DIMENSIONS):
                step = np.bincount(slots, np.repeat(back[:, k], sizes) * value, BUCKETS).astype(np.float32)
                seen[k] += step**2
                embed[k] -= rate * step / np.sqrt(seen[k])
            embed *= 1 - rate * DECAY
    return ((out[:, 1] - out[:, 0]) @ embed * SCALE).astype(np.float32), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int) -> DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class, the same ones in every run."""
    order = F.xxhash64("doc_id")
    found = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = found.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * per_class ids.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, float]:
    """A model from the labelled documents in ``labels`` (``doc_id`` and a 0/1 column).

    All tasks turn sampled texts into n-gram bags, whose size does not depend on
    the length of a text; one task trains on those, and the driver gets only the
    model.  Rows with other labels are ignored.
    """
    counts = {r["label"]: r["count"] for r in labels.groupBy(F.col(label_col).cast("int").alias("label")).count().collect() if r["label"] in (0, 1)}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(t) for t in bytes_of(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x, _ in found], pa.binary()), pa.array([w.tobytes() for _, w in found], pa.binary()), batch.column(1)], ["slots", "weights", "label"])

    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(s, np.int32), np.frombuffer(w, np.float32), y) for b in batches for s, w, y in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: (r[2], r[0].tobytes()[:400], r[1].tobytes()[:400]))  # the order in which tasks end does not matter
        # Each class weighs as much as it does among all labels.
        sampled = Counter(r[2] for r in rows)
        weights = [counts.get(k, 0) / max(1, sampled[k]) for k in (0, 1)]
        mean = sum(weights[r[2]] for r in rows) / max(1, len(rows)) or 1.0
        odds, bias = train(rows, (weights[0] / mean, weights[1] / mean))
        yield pa.RecordBatch.from_arrays([pa.array([odds.tobytes()], pa.binary()), pa.array([bias])], ["odds", "bias"])

    sample = labelled_sample(docs, labels, label_col, per_class).mapInArrow(bags, "slots binary, weights binary, label int")
    found = sample.repartition(1).mapInArrow(model, "odds binary, bias double").collect()
    return (np.frombuffer(found[0]["odds"], np.float32), found[0]["bias"]) if found else train([])


def scorer(model: tuple[np.ndarray, float]) -> Callable[[list[bytes]], np.ndarray]:
    """A function from texts to chances of class 1.  It remembers what each word adds."""
    odds, bias = model

    class Words(dict):
        def __missing__(self, word: bytes) -> float:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            slots = subwords(word)
            value = self[word] = float(odds[slots].sum()) / len(slots)
            return value

    known = Words()

    def score(texts: list[bytes]) -> np.ndarray:
        logits = [bias + sum(map(known.__getitem__, words := set(words_of(t)))) / (len(words) + SMOOTHING) for t in texts]
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))

    return score


def with_score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is toxic in ``score_col``, which replaces a column of that name.

    A NULL text, an empty one and one without words get the share of toxic
    documents that the model expects.  Rows never affect each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per n-gram slot: 256 kB
    rows = docs.drop(score_col)
    at = rows.columns.index(text_col)
    numbered = rows.toDF(*[f"_{i}" for i in range(len(rows.columns))])
    schema = T.StructType([*numbered.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(bytes_of(batch.column(at))), pa.float64())], names=schema.names)

    return numbered.mapInArrow(run, schema).toDF(*rows.columns, score_col)


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def start() -> Callable[[pa.RecordBatch], np.ndarray]:
        score = scorer(shared.value)
        return lambda batch: score(bytes_of(batch.column(at))) < threshold

    return keep_rows(docs, start)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
