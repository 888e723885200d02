"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.workspace import new_run_dir

#: A word is a run of anything but ASCII white space, which is also how ``bytes.split()`` cuts.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def texts_of(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, NULL as the empty text."""
    return [t or "" for t in column.to_pylist()]


def bytes_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column, NULL as the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds few bytes, or one row if that row is larger.

    Tasks then need memory for a few megabytes of text and the longest single
    document, whatever the batch size of the session.
    """
    for batch in batches:
        step = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def keep_rows(docs: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` that are to stay, with all their columns, whatever those are called.

    ``start`` is called once in each task and returns the function that decides on batches of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decide = start()
        for batch in slices(batches):
            yield batch.filter(pa.array(decide(batch)))

    numbered = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def id_bucket(id_col: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``: a split that never changes with the data."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % buckets


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    The files replace the lineage: later stages, and tasks that are retried
    after an executor is lost, read them instead of computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
