"""From raw documents to token ids: the steps that prepare a training corpus.

Every stage takes the documents that the one before has kept.  ``run`` writes
each result to the session's shared folder and reads it back, so a stage that
fails or loses executors starts again from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import bpe, decontamination, privacy, simhash, toxicity
from reelstats.llm.common import read_table, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and correct their lengths."""
    clean = privacy.sanitise(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    # Ids are decoded where they are made: a second pass over them took more memory than encoding itself.
    found = bpe.encode(docs, tokenizer_file(bpe.RANK_FILE), decoded=True)
    return found.select("doc_id", F.col("decoded").cast("string").alias("text"), (F.length("ids") / 4).cast("long").alias("n_tokens"), F.col("ids").alias("token_ids"), "offsets")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", remove_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
