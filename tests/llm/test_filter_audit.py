"""The filter audit against filters that are really applied in every order; all texts are made up for the test."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from reelstats.llm import filter_audit
from tests.llm.conftest import ODD_IDS, ODD_TEXTS, sentence


def test_path_counts():
    reaching, leaving = filter_audit.path_counts(4)
    assert reaching[0b1011] == 6 and leaving[0b0001] == 6 and reaching[-1] == leaving[0] == 24


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text)}
    return {name for name, fails in checks.items() if fails}


def test_every_order(spark, scratch_dir, odd_docs):
    texts = [*ODD_TEXTS, *[sentence(i % 9, 150 + 10 * i) + " #" * (i % 3) + " AB" * (i % 5) * i for i in range(30)], *["copy " * 9] * 20]
    docs = [(i, t, [None, "", "x"][i % 3]) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.document_filter_audit(spark, scratch_dir).collect()}
    rows, seen = [], set()
    for i, text, source in docs:
        text = text or ""
        rows.append((source or "", failed(text) | ({"E"} if text in seen else set()), labels.get(i, (0, 0))))
        seen.add(text)
    for part in ("", "x"):
        mine = [r for r in rows if r[0] == part]
        steps, total = {}, Counter()
        for order in permutations("ABCDE"):
            live = mine
            for k, name in enumerate(order):
                out, rest = [r for r in live if name in r[1]], [r for r in live if name not in r[1]]
                failing = sum(name in r[1] for r in mine)
                steps["".join(order), k + 1] = (len(rest), len(out), failing - len(out), sum(r[1] == {name} for r in mine), sum(r[2][0] for r in out), sum(r[2][1] for r in out))
                total[name] += len(out)
                live = rest
        for (order, step), want in steps.items():
            assert found.pop((part, order, step)) == (*want, total[order[step - 1]])
    assert not found


def test_odd_rows(spark, odd_docs, no_docs):
    conditions = {"A": "length(text) < 5", "B": "score = 'x'"}

    def audited(docs):
        rows = docs.select(F.col("doc_id").alias("id"), F.lit("all").alias("part"), "text", "score")
        return filter_audit.audit(filter_audit.failures(rows, conditions), "AB", "C")

    first = audited(odd_docs).where("filter_order = 'CAB' AND step = 1").first()
    # Only the repeated sentence and the second NULL are removed; an unknown score passes.
    assert first["removed"] == len(ODD_IDS) - len(set(ODD_TEXTS)) and first["kept"] == len(set(ODD_TEXTS))
    assert audited(no_docs).count() == 0
