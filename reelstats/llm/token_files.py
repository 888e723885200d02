"""Token ids in ORC files, ordered by document.

ORC packs integers by run-length encoding and keeps row indexes and Bloom
filters for each stripe, so a reader can take single documents or stripes of a
large corpus without scanning the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.bpe import ENCODED_BYTES, PackedIds, encode_texts, packed_column
from reelstats.llm.common import read_table, slices, texts_of, tokenizer_file
from reelstats.workspace import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: First bytes of the white space beyond ASCII in UTF-8.
WHITE_SPACE_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
#: Pre-tokens that are encoded at once.
JOINED = 4000
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}


class LibraryIds(PackedIds):
    """Pre-tokens and their packed ids, encoded by the ``tokenizers`` library when they are first asked for."""

    def __init__(self, content: bytes):
        # Spark runs a worker on each core; the library's own threads would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({})
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a byte of a token is one character of its name
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def compute(self, pieces: pa.Array) -> pa.Array:
        """Packed ids of distinct pre-tokens.

        Most are a space and a word.  Such pre-tokens stay whole when they are
        joined, so thousands are encoded as one text; the sizes of the tokens
        tell where each pre-token ends.  The others are encoded one by one.
        """
        if not len(pieces):
            return pieces
        _, bounds, values = pieces.buffers()
        values, starts = np.frombuffer(values, np.uint8), np.frombuffer(bounds, np.int32, len(pieces))
        second = values[np.minimum(starts + 1, len(values) - 1)]
        joins = (values[starts] == 0x20) & (pc.binary_length(pieces).to_numpy() > 1) & (second > 0x20) & ~np.isin(second, WHITE_SPACE_BYTES)
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        found = []
        # The library's results are large, so few are held at once.
        words, others = pieces.filter(pa.array(joins)), pieces.filter(pa.array(~joins))
        for start in range(0, len(words), JOINED):
            part = words[start : start + JOINED]
            text = b"".join(part.to_pylist()).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(pc.binary_length(part).to_numpy())) + 1
            found.append(packed_column(ids, np.append(0, ends)))
        for part in batched(others.to_pylist(), JOINED):
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            found.append(pa.array([np.array(e.ids, "<u4").tobytes() for e in encoded], pa.binary()))
        return pa.concat_arrays(found).take(pa.array(np.argsort(order)))


_caches: dict[int, LibraryIds] = {}


def write_tokens(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = END_ID) -> None:
    """Encode every text and write ``doc_id, file_start, n_tokens, ids`` as ORC files in ascending id order.

    ``tokenizer`` is the content of a byte-level BPE file of the ``tokenizers``
    library.  Each document ends with ``end_id``; a NULL or empty text has only
    that.  ``file_start`` counts the ids before the document in its file.  Rows
    with a NULL id come first and equal ids stand side by side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary file: a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = shared.value
        if (key := hash(content)) not in _caches:
            _caches.clear()
            _caches[key] = LibraryIds(content)
        start = 0
        for batch in slices(batches, ENCODED_BYTES):
            ids, bounds, *_ = encode_texts(texts_of(batch.column(1)), _caches[key])
            ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
            bounds = bounds + np.arange(len(bounds))
            arrays = [batch.column(0), pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
            start += int(bounds[-1])
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "file_start", "n_tokens", "ids"])

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(run, f"doc_id {kind}, file_start long, n_tokens long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the files under ``path``; ``start`` counts the ids of all documents before."""
    rows = spark.read.orc(path).select("*", F.col("_metadata.file_path").alias("file"))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("ids"))
    # One row for each file.
    before = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "file").select("doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column(3)
            data, bounds = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
            found = [zlib.crc32(data[a:b]) for a, b in pairwise(bounds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = tokens.select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    path = new_run_dir(spark, "token_files")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER_FILE))
    return checksums(read_tokens(spark, path))
