"""Sharding, language-model scores and the pipeline."""

import collections
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.llm import language_model, sharding
from tests.llm.conftest import ODD_TEXTS, frame, sentence


def test_matrix_has_the_sizes_of_partitions_and_shards(monkeypatch):
    counts = [0, 5, 100, 7, 31]
    for most in (sharding.MOST_DRAWN, 40):
        monkeypatch.setattr(sharding, "MOST_DRAWN", most)
        matrix = sharding.communication_matrix(counts, 7, seed=1)
        assert [sum(row) for row in matrix] == counts
        columns = [sum(column) for column in zip(*matrix, strict=True)]
        assert max(columns) - min(columns) <= 1 and min(map(min, matrix)) >= 0


def test_shuffle(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_IN_ORDER", 50)
    docs = frame(spark, [str(i) for i in range(3000)]).repartition(5)
    rows = sharding.shuffle(docs, 7).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r["shard"]].append((r["slot"], r["doc_id"]))
    assert sorted(i for s in shards.values() for _, i in s) == list(range(3000))
    assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in shards.values())
    assert sorted(map(len, shards.values())) == [428, 428, 428, 429, 429, 429, 429]
    order = [i for _, i in sorted(shards[0])]
    assert 0.3 < sum(a < b for a, b in zip(order, order[1:], strict=False)) / len(order) < 0.7
    assert set(sharding.shuffle(odd_docs, 3).columns) == set(odd_docs.columns)
    assert sharding.shuffle(odd_docs, 40).count() == len(ODD_TEXTS)
    assert sharding.shuffle(no_docs, 3).count() == 0


def test_scores(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 3000)
    texts = [*[sentence(i % 37, 50) for i in range(200)], None, "", "UNSEEN words"]
    rows = language_model.score(frame(spark, texts), F.col("doc_id") % 5 != 0).collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = counts.total()
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r["score"] < 0
    held = [r for r in rows if not r["train"] and r["doc_id"] < 200]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score(odd_docs, F.lit(True)).count() == len(ODD_TEXTS)
    assert language_model.score(odd_docs, F.lit(False)).where("score < 0").count() == len(ODD_TEXTS)
    assert language_model.score(no_docs, F.lit(True)).count() == 0


def test_scores_equal_a_model_by_hand(spark, monkeypatch):
    weights = np.random.default_rng(3).dirichlet([1, 1, 1], language_model.BUCKETS)
    learned = []
    monkeypatch.setattr(language_model, "mixture_weights", lambda cells, counts, even: learned.append(counts.sum()) or weights)
    texts = [*[sentence(i % 37, 30) for i in range(120)], None, "", "UNSEEN words"]
    rows = language_model.score(frame(spark, texts), F.col("doc_id") % 5 != 0).collect()
    words, pairs = collections.Counter(), collections.Counter()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    for i, text in enumerate(tokens):
        if i % 5:
            words.update(text)
            pairs.update(zip([None, *text], text))
    for r in rows:
        want = 0
        for before, word in zip([None, *tokens[r["doc_id"]]], tokens[r["doc_id"]]):
            context = words[before]
            mixed = weights[math.ceil(math.log2(context + 1))] * [min(1, pairs[before, word] / max(context, 1)), words[word] / words.total(), 1 / (len(words) + 1)]
            want += math.log10(mixed.sum())
        assert r["score"] == pytest.approx(want)
    # Weights are learned from small tables too.
    assert 0 < learned[0] < words.total() / 2


def test_equal_rows_reach_all_shards(spark):
    rows = sharding.shuffle(frame(spark, ["same"] * 1000).select("text").repartition(3), 40).collect()
    assert collections.Counter(r["shard"] for r in rows) == dict.fromkeys(range(40), 25)
    place = frame(spark, [*["same"] * 900, *["other"] * 100]).select("text").coalesce(1)
    assert sum(any(r["shard"] == s and r["text"] == "other" for r in sharding.shuffle(place, 40).collect()) for s in range(40)) > 30


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_stages(spark, odd_dir, odd_docs, no_docs):
    for docs in (spark.read.parquet(f"{odd_dir}/documents.parquet"), odd_docs, no_docs):
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, odd_dir).cache()
            assert found.count() <= before, name
            if name != "encoding":
                assert found.columns == docs.columns
                docs, before = found, found.count()


def test_whole_documents_are_sharded(spark, monkeypatch, scratch_dir):
    texts = [sentence(i, 30) for i in range(90)] + [None]
    frame(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    given = []
    shuffle = sharding.shuffle
    monkeypatch.setattr(sharding, "shuffle", lambda docs: given.append(docs.columns) or shuffle(docs))
    rows = sharding.document_shards(spark, scratch_dir).collect()
    assert "text" in given[0]
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t or "") + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
