"""Language identification on invented languages made from different syllables."""

import random

import numpy as np

from reelstats.llm import language_id
from tests.llm.conftest import ODD_TEXTS, frame

SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "ei", "ne"], "cc": ["ção", "ñu", "ka", "qui"]}


def text(language, seed, words=30):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[language], k=3)) for _ in range(words))


def labelled(spark, count):
    rows = [(i, text(name, i), name) for i in range(count) for name in [list(SYLLABLES)[i % 3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = labelled(spark, 400)
    found = language_id.identify(docs.where("doc_id >= 200"), language_id.fit(docs.where("doc_id < 200"))).join(docs, "doc_id").collect()
    assert len(found) == 200 and np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert all(1 / 3 <= r["score"] <= 1 for r in found)


def test_grams_equal_slices_of_the_text(monkeypatch):
    def counted(t):
        return sorted(s for slots in language_id.grams(language_id.letters(t)) for s in slots.tolist())

    whole = counted("Der Hund, 12 Katzen!" * 9)
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert counted("Der Hund, 12 Katzen!" * 9) == whole
    assert len(counted("ab")) == 2 + 3 + 2 and counted("AB") == counted("ab") and counted("12 !") == []


def test_document_frequencies_cover_all_rows(spark):
    found = language_id.frequencies(frame(spark, ["ab", "ab ab", "x", None]).repartition(3))
    slots = next(language_id.grams(language_id.letters("ab")))
    assert np.allclose(found[slots], np.log(5 / 3) + 1)


def test_odd_rows(spark, odd_docs, no_docs):
    model = language_id.fit(labelled(spark, 30))
    rows = language_id.identify(odd_docs, model).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert [r["lang_pred"] == "und" and r["score"] == 0 for r in rows].count(True) == sum(not any(c.isalpha() for c in t or "") for t in ODD_TEXTS)
    assert language_id.identify(no_docs, model).count() == 0
    nothing = language_id.fit(no_docs)
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, nothing).collect()} == {"und"}
    assert language_id.identify(odd_docs, language_id.fit(odd_docs.limit(0).unionByName(frame(spark, ["abc"])))).count() == len(ODD_TEXTS)
