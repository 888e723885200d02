"""Byte-level BPE encoding and decoding of whole texts.

``pretokens`` cuts each text; every slice is merged once by the rank file's
pair ranks and then served from a cache of packed ids, so frequent words cost a
dictionary lookup.  Ids travel as binary columns of little-endian unsigned
32-bit integers, which Spark can measure, hash and store without Python.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, slices, texts_of, tokenizer_file
from reelstats.llm.pretokens import cut

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Text that is encoded at once.
ENCODED_BYTES = 4 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and rank of every line of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: join the neighbouring pair of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge`` for pieces of any length: a heap finds the lowest pair, so time stays near linear."""
    import heapq

    none, n = len(ranks), len(piece)
    end, left = list(range(1, n + 1)), list(range(-1, n - 1))  # a part is piece[i:end[i]]; left[i] is the part before it

    def rank(i: int) -> int:
        return ranks.get(piece[i : end[end[i]]], none) if end[i] < n else none

    heap = [(r, i) for i in range(n - 1) if (r := rank(i)) < none]
    heapq.heapify(heap)
    gone = bytearray(n)
    while heap:
        r, i = heapq.heappop(heap)
        if gone[i] or rank(i) != r:
            continue
        j = end[i]
        gone[j], end[i] = 1, end[j]
        if end[i] < n:
            left[end[i]] = i
        for k in (left[i], i):
            if k >= 0 and (r := rank(k)) < none:
                heapq.heappush(heap, (r, k))
    return [ranks[piece[i : end[i]]] for i in range(n) if not gone[i]]


class PackedIds:
    """Pre-tokens and their ids as packed bytes, computed when they are first asked for.

    Both are Arrow columns, which need a fraction of the memory of Python objects.
    """

    #: Size at which the columns start afresh.
    most_bytes = 24 << 20

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = self.ids = pa.array([], pa.binary())

    def compute(self, pieces: pa.Array) -> pa.Array:
        merged = (merge(p, self.ranks) if len(p) < 200 else merge_long(p, self.ranks) for p in pieces.to_pylist())
        return pa.array([np.array(ids, "<u4").tobytes() for ids in merged], pa.binary())

    def of(self, pieces: pa.Array) -> pa.Array:
        """Packed ids of distinct pre-tokens."""
        place = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(place.is_null())
        pieces, ids = pa.concat_arrays([self.pieces, new]), pa.concat_arrays([self.ids, self.compute(new)])
        at = place.fill_null(0).to_numpy(zero_copy_only=False).copy()
        at[place.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(self.pieces), len(pieces))
        self.pieces, self.ids = (pieces, ids) if pieces.nbytes + ids.nbytes <= self.most_bytes else (pieces[:0], ids[:0])
        return ids.take(pa.array(at))


_caches: dict[int, PackedIds] = {}


def packed_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose entries are the stretches of ``values`` between ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def encode_texts(texts: list[str], cache: PackedIds) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts and where each text's begin; character offsets of pre-tokens and where each text's begin.

    Equal pre-tokens of all texts are found first, so each is looked up once.
    """
    joined, starts, begins = cut(texts)
    if not len(starts):
        return np.zeros(0, "<u4"), begins, np.zeros(0, "<u4"), begins
    data = joined.encode()
    at = starts if joined.isascii() else np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[starts]
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    packed = cache.of(pieces.dictionary).take(pieces.indices)
    _, ends, values = packed.buffers()
    ends = np.frombuffer(ends, np.int32, len(starts) + 1).astype(np.int64) // 4
    ids = np.frombuffer(values, "<u4", ends[-1])
    first = np.searchsorted(starts, begins)
    offsets = (starts - np.repeat(begins[:-1], np.diff(first))).astype("<u4")
    return ids, ends[first], offsets, first


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every text: ``id_col``, ``ids`` and ``offsets``, one row per input row.

    ``ranks`` is the content of a rank file.  ``ids`` are packed token ids and
    ``offsets`` the packed character positions at which pre-tokens start, so a
    stretch of ids can be traced back to its text.  A NULL or empty text has
    neither.  Rows with a NULL or repeated id are encoded like any other;
    further columns of ``docs`` are not read.  With ``decoded`` the ids are
    decoded again at once, and a column of that name has the bytes they stand for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file: about a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = shared.value
        if (key := hash(content)) not in _caches:
            _caches.clear()
            _caches[key] = PackedIds(read_ranks(content))
        tokens = token_column(content) if decoded else None
        for batch in slices(batches, ENCODED_BYTES):
            ids, id_bounds, offsets, offset_bounds = encode_texts(texts_of(batch.column(1)), _caches[key])
            columns = [batch.column(0), packed_column(ids, id_bounds), packed_column(offsets, offset_bounds)]
            if decoded:
                columns.append(decode_ids(columns[1], tokens))
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "offsets", "decoded"][: len(columns)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, offsets binary" + ", decoded binary" * decoded).withColumnRenamed("id", id_col)


def token_column(ranks: bytes) -> pa.Array:
    """The bytes of every token, placed by id."""
    tokens = {rank: token for token, rank in read_ranks(ranks).items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


def decode_ids(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that each entry of packed ids stands for.  All entries are looked up at once, without Python objects."""
    _, ends, values = packed.cast(pa.binary()).fill_null(b"").buffers()
    bounds = np.frombuffer(ends, np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64) // 4
    ids = np.frombuffer(values or b"", "<u4", bounds[-1])[bounds[0] :]
    found = tokens.take(pa.array(ids))
    _, token_ends, text = found.buffers()
    token_ends = np.frombuffer(token_ends, np.int32, len(ids) + 1)
    return packed_column(np.frombuffer(text or b"", np.uint8), token_ends[bounds - bounds[0]])


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for (none for NULL)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index("ids")
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*kept, F.col("ids").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_column(shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_ids(batch.column(at), tokens)], names=schema.names)

    return encoded.select(*kept).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    found = encode(read_table(spark, data_dir, "documents"), tokenizer_file(RANK_FILE), decoded=True)
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.length("offsets") / 4).cast("long").alias("n_pretokens"),
    )
