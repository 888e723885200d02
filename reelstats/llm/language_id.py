"""The language of a text, by a sparse linear model on its character n-grams.

An n-gram weighs its share of the text times its inverse document frequency,
which comes from all documents with a known language.  A multinomial logistic
regression is fitted on a bounded sample with follow-the-regularised-leader
steps, whose elastic-net penalty leaves most weights at zero.  One temperature,
chosen on sampled documents kept out of the fit, turns its scores into honest
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import id_bucket, read_table, slices, texts_of

#: Slots for hashed n-grams, the lengths used, and how many n-grams are looked at together.
BITS, SIZES, BLOCK = 16, (1, 2, 3), 1 << 20
BUCKETS = 1 << BITS
#: The most documents of each language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 1000
#: Steps of the fit: learning rate, its offset, and the weights of the absolute and the squared penalty.
ALPHA, BETA, L1, L2, EPOCHS = 0.1, 1.0, 0.05, 0.1, 4
#: Every so many sampled documents one is kept for the temperature.
CALIBRATE = 5
TEMPERATURES = np.geomspace(0.05, 20, 200)
#: Shares of n-grams are small numbers; they count in percent.
SCALE = 100.0
UNKNOWN = "und"

_letters: list[np.ndarray] = []


class Model(NamedTuple):
    """``weights`` has a row for each slot and a column for each language, temperature and frequencies included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def letters(text: str) -> np.ndarray:
    """Code points of the lower-case text between two zeros; everything but letters is zero too."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters[0][codes], codes, 0)


def grams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Slots of all n-grams in blocks.  Those that start outside of a word, or have no letter, don't count."""
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + max(SIZES) - 1].astype(np.uint64)
        value = np.zeros(len(part), np.uint64)
        for n in SIZES:
            value = (value[: len(part) - n + 1] + part[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            first = part[: len(value)] != 0
            if n > 1:
                first |= part[1 : len(value) + 1] != 0
            yield (value[:BLOCK][first[:BLOCK]] >> np.uint64(64 - BITS)).astype(np.int64)


def shares(text: str) -> np.ndarray:
    """The percentage of the text's n-grams in each slot."""
    counts = np.zeros(BUCKETS, np.int64)
    for slots in grams(letters(text)):
        counts += np.bincount(slots, minlength=BUCKETS)
    return counts * (SCALE / max(1, counts.sum()))


def frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every slot over all rows of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS + 1, np.int64), 0
        present = np.zeros(BUCKETS + 1, bool)
        for batch in batches:
            for part in slices([batch]):
                for text in texts_of(part.column(0)):
                    present[:] = False
                    present[BUCKETS] = True
                    for slots in grams(letters(text)):
                        present[slots] = True
                    found += present
                    rows += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["slot", "docs"])

    counts = docs.select(text_col).mapInArrow(run, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs"))
    total = np.zeros(BUCKETS + 1)
    # A row for each slot at most.
    for slot, n in counts.collect():
        total[slot] = n
    return np.log((1 + total[BUCKETS]) / (1 + total[:BUCKETS])) + 1


def softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(-1, keepdims=True))
    return chance / chance.sum(-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, str]], seed: int = 7) -> tuple[list[str], np.ndarray]:
    """Languages and weights (a row for each slot, and the bias) from rows of slots, values and language, divided by the temperature."""
    languages = sorted({r[2] for r in rows})
    number = {name: k for k, name in enumerate(languages)}
    pull, seen = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        z = pull[slots]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(seen[slots])) / ALPHA + L2)

    order = np.random.default_rng(seed).permutation(len(rows))
    kept, fitted = order[::CALIBRATE], [i for k, i in enumerate(order) if k % CALIBRATE or len(rows) < 2 * CALIBRATE]
    for _ in range(EPOCHS):
        for i in fitted:
            slots, values, language = rows[i]
            slots, values = np.append(slots, BUCKETS), np.append(values, 1.0)
            now = weights(slots)
            error = softmax(values @ now)
            error[number[language]] -= 1
            slope = values[:, None] * error
            more = seen[slots] + slope**2
            pull[slots] += slope - (np.sqrt(more) - np.sqrt(seen[slots])) / ALPHA * now
            seen[slots] = more
    final = weights(slice(None))
    logits = np.array([v @ final[s] + final[BUCKETS] for s, v, _ in (rows[i] for i in kept)])
    true = [number[rows[i][2]] for i in kept]
    losses = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(true)), true], 1e-300)).sum() for t in TEMPERATURES]
    return languages, final / TEMPERATURES[int(np.argmin(losses))]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """A model from the rows of ``docs`` (``doc_id``, text and language) whose language is known.

    All tasks count document frequencies over whole texts.  The weights are
    fitted in one task on at most ``per_language`` documents of each language,
    the same ones in every run, each as n-gram shares of bounded size; the driver
    gets the model only.  Without any row the model knows no language.
    """
    known = docs.select("doc_id", F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    inverse = frequencies(known)
    hashed = F.xxhash64("doc_id")
    # About twice the sample is ranked, however many documents a language has.
    # One row for each language, as many as the model has columns.
    ids = known.select("doc_id", "lang").join(F.broadcast(known.groupBy("lang").agg(F.count("*").alias("docs"))), "lang")
    ids = ids.where(F.pmod(hashed, F.lit(1 << 30)) * F.col("docs") < (2 * per_language) << 30)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "doc_id"))
    # At most per_language ids of each language.
    chosen = ids.withColumn("place", place).where(F.col("place") <= per_language).select("doc_id").distinct()
    sample = known.join(F.broadcast(chosen), "doc_id").select("text", "lang")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shares(t) for t in texts_of(batch.column(0))]
            slots = [np.flatnonzero(x) for x in found]
            values = [(x * inverse)[s].tobytes() for x, s in zip(found, slots, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in slots], pa.binary()), pa.array(values, pa.binary()), batch.column(1)], ["slots", "values", "lang"])

    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(s, np.int64), np.frombuffer(v), name) for b in batches for s, v, name in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: (r[2], r[0].tobytes()[:400], r[1].tobytes()[:400]))  # the order in which tasks end does not matter
        if rows:
            languages, weights = train(rows)
            yield pa.RecordBatch.from_arrays([pa.array([languages]), pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["languages", "weights"])

    found = sample.mapInArrow(bags, "slots binary, values binary, lang string").repartition(1).mapInArrow(model, "languages array<string>, weights binary").collect()
    if not found:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    weights = np.frombuffer(found[0]["weights"], np.float32).reshape(BUCKETS + 1, -1)
    return Model(found[0]["languages"], (weights[:BUCKETS] * inverse[:, None]).astype(np.float32), weights[BUCKETS])


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, the probability of that language, for every row of ``docs``.

    A text without a letter, also an empty or NULL one, is ``und`` with score 0.
    Rows never affect each other; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # slots times languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, bias = shared.value
        columns = np.ascontiguousarray(weights.T)
        for batch in slices(batches):
            names, scores = [], []
            for text in texts_of(batch.column(1)):
                codes = letters(text)
                if not languages or not codes.any():
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total, logits = 0, np.zeros(len(languages))
                for slots in grams(codes):
                    total += len(slots)
                    logits += [column[slots].sum(dtype=np.float64) for column in columns]
                chance = softmax(logits * (SCALE / total) + bias)
                best = int(chance.argmax())
                names.append(languages[best])
                scores.append(float(chance[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
