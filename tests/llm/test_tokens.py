"""Encoding against the public libraries, decoding as a round trip, and what is built on both."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import bpe, lengths, token_files
from reelstats.llm.common import tokenizer_file
from tests.llm.conftest import ODD_IDS, ODD_TEXTS, frame

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(tokenizer_file(bpe.RANK_FILE)), special_tokens={})


def test_ids_equal_the_library(library):
    pick = random.Random(1)
    letters = "aéZ'''ssttrreevvllmd  \n\t\r\x1c\x85　​12²Ⅷ.,!́漢字😀"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randrange(30))) for _ in range(20_000)]
    texts += ["", "'", "'s", " ", "x" * 3000, "ab " * 50 + "!" * 1000, "  ", "a  b   c \n d"]
    ids, bounds, offsets, first = bpe.encode_texts(texts, bpe.PackedIds(library._mergeable_ranks))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == library.encode_ordinary(text)
        assert "".join(text[a:b] for a, b in zip(offsets[first[k] : first[k + 1]], [*offsets[first[k] + 1 : first[k + 1]], None], strict=False)) == text


def test_both_merges_agree(library):
    pick = random.Random(2)
    for _ in range(300):
        piece = bytes(pick.choice(b"aabthe inon") for _ in range(pick.randrange(1, 60)))
        assert bpe.merge(piece, library._mergeable_ranks) == bpe.merge_long(piece, library._mergeable_ranks)


def test_encode_and_decode_odd_rows(odd_docs, no_docs, library):
    ranks = tokenizer_file(bpe.RANK_FILE)
    rows = bpe.decode(bpe.encode(odd_docs, ranks).withColumn("kept", F.col("ids")), ranks).collect()
    assert sorted((r["decoded"].decode(), np.frombuffer(r["kept"], "<u4").tolist()) for r in rows) == sorted((t or "", library.encode_ordinary(t or "")) for t in ODD_TEXTS)
    at_once = bpe.encode(odd_docs, ranks, decoded=True).collect()
    assert sorted((r["decoded"], r["ids"]) for r in at_once) == sorted((r["decoded"], r["kept"]) for r in rows)
    assert bpe.encode(no_docs, ranks).count() == bpe.encode(no_docs, ranks, decoded=True).count() == 0


def test_token_files(spark, odd_docs, no_docs, scratch_dir):
    from tokenizers import Tokenizer

    content = tokenizer_file(token_files.TOKENIZER_FILE)
    plain = Tokenizer.from_str(content.decode())
    expected = sorted(((-1 if i is None else i), [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in zip(ODD_IDS, ODD_TEXTS, strict=True))
    token_files.write_tokens(odd_docs, f"{scratch_dir}/tokens", content)
    tokens = token_files.read_tokens(spark, f"{scratch_dir}/tokens")
    rows = tokens.orderBy("start").collect()
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows]])[:-1].tolist()
    assert [-1 if r["doc_id"] is None else r["doc_id"] for r in rows] == [i for i, _ in expected]
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in rows) == expected
    sums = sorted(r["ids_crc32"] for r in token_files.checksums(tokens).collect())
    assert sums == sorted(zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in expected)
    token_files.write_tokens(no_docs, f"{scratch_dir}/none", content)
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_totals_for_every_limit(spark, odd_docs, no_docs, library):
    ranks = tokenizer_file(bpe.RANK_FILE)
    sizes = [len(library.encode_ordinary(t or "")) for t in ODD_TEXTS]
    rows = lengths.by_limit(lengths.histogram(odd_docs, ranks)).collect()
    assert {r["n_tokens"]: r["n_docs"] for r in rows} == {n: sizes.count(n) for n in sizes}
    for r in rows:
        n = r["n_tokens"]
        assert r["docs_longer"] == sum(s > n for s in sizes)
        assert r["tokens_longer"] == sum(s for s in sizes if s > n)
        assert r["tokens_truncated"] == sum(min(s, n) for s in sizes)
        assert r["share_fitting"] == pytest.approx(sum(s <= n for s in sizes) / len(sizes))
    assert lengths.by_limit(lengths.histogram(no_docs, ranks)).count() == 0
    assert lengths.by_limit(lengths.histogram(frame(spark, ["a", None]), ranks)).count() == 2
