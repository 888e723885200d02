"""Toxicity, near-duplicates, benchmark copies, personal data and quality rules."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import decontamination, privacy, quality, simhash, toxicity
from tests.llm.conftest import ODD_TEXTS, frame, sentence


def test_toxicity_on_held_out_texts_and_new_spellings(spark, odd_docs, no_docs):
    pick = random.Random(4)

    def text(i, toxic):
        words = sentence(i).split()
        return " ".join([*words, *([pick.choice(["grobbelig", "snarkvol", "vuilbek"])] * 2 if toxic else [])])

    docs = frame(spark, [text(i, i % 3 == 0) for i in range(900)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, per_class=300)
    score = toxicity.scorer(model)
    new = [text(1000 + i, i % 2 == 0).encode() for i in range(200)]
    assert np.mean((score(new) >= 0.5) == (np.arange(200) % 2 == 0)) > 0.95
    assert score([(sentence(7) + " grobbeligg snarkvoll").encode()])[0] > score([sentence(7).encode()])[0] + 0.2
    rows = toxicity.with_score(odd_docs, model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert toxicity.with_score(no_docs, model).count() == 0
    assert toxicity.scorer(toxicity.fit(no_docs, labels))([b"word"])[0] == 0.5


def components(prints, bits):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                parent[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_links_find_every_close_pair(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            p ^= sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 5)))
            prints.add(p)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = {frozenset((r["a"] % (1 << 64), r["b"] % (1 << 64))) for r in simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()}
    assert found == {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 4}


def test_longer_segments_for_more_fingerprints(spark):
    assert [simhash.segments_for(n, 4) for n in (1000, 10**6, 10**10)] == [5, 3, 2]
    pairs = [(a, b) for a in range(0, 60, 3) for b in range(a + 3, 60, 3)] + [(100, 101)]
    kept = simhash.spanning_links(spark.createDataFrame(pairs, "a long, b long").coalesce(1)).collect()
    assert len(kept) == 20 and set(map(tuple, kept)) <= set(pairs)


def test_near_duplicates(spark, odd_docs, no_docs):
    base = sentence(8, 300).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k:]) for k in range(0, 300, 30)] + [sentence(i, 40) for i in range(20, 30)] + [None, "", "One two", "one TWO"]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    roots = components(set(prints), 4)
    for r in rows:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component_id"] == min(i for i, p in enumerate(prints) if roots[p] == roots[prints[r["doc_id"]]])
    assert simhash.near_duplicates(odd_docs).count() == len(ODD_TEXTS)
    kept = simhash.drop_near_duplicates(odd_docs)
    # The equal rows 4 leave one, the empty texts 0 to 2 leave one, and rows without an id stay.
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()) == [-1, -1, 0, 3, 4, 6, 8, 9]
    assert kept.columns == odd_docs.columns and simhash.drop_near_duplicates(no_docs).count() == 0


def test_benchmark_passages(spark, odd_docs, no_docs):
    items = [sentence(100 + i, 40) + ". " + sentence(200 + i, 8) + "." for i in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    words = items[3].split()
    reworded = " ".join(w if i % 5 or i > 38 else "other" for i, w in enumerate(words))
    texts = [sentence(300, 200) + "\n" + items[1].upper() + "!! " + sentence(301, 200), reworded, items[2], *[sentence(400 + i, 300) for i in range(40)], None, ""]
    docs = frame(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.matches(docs, benchmark).collect()} == {(0, 1), (1, 3), (2, 2)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(3, len(texts)))
    assert decontamination.matches(odd_docs, benchmark).count() == 0
    assert decontamination.matches(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_most_reworded_items_are_found_and_the_answer_decides(spark):
    pick = random.Random(8)
    items = [sentence(3000 + i, 30 + i % 30) + "." for i in range(150)]
    other = sentence(1, 5000).split()
    texts, wrong = [], []
    for i, item in enumerate(items):
        words = item[:-1].split()
        first = len(words) * 4 // 5
        changed = [pick.choice(other) if k < first and pick.random() < (0.25, 0.33)[i % 2] else w for k, w in enumerate(words)]
        around = [sentence(10_000 + i, 40), sentence(20_000 + i, 40)]
        texts.append(" ".join([around[0], *changed, around[1]]))
        # The same words with a new end, which holds the answer.
        wrong.append(" ".join([around[0], *words[: len(words) * 7 // 10], *[f"new{k}" for k in range(40)]]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.matches(frame(spark, [*texts, *wrong]), benchmark).collect()}
    for rate in (0, 1):
        assert sum((i, i) in found for i in range(rate, 150, 2)) >= 0.9 * 75
    assert all(d == i for d, i in found)


def test_every_copy_is_found_in_a_large_benchmark(spark):
    items = [sentence(1000 + i, 24) for i in range(1100)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{sentence(5000 + i, 50)} {items[11 * i]} {sentence(6000 + i, 50)}" for i in range(100)]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.matches(frame(spark, texts), benchmark).collect()}
    assert found == {(i, 11 * i) for i in range(100)}


def test_short_items_are_found_inside_long_texts(spark):
    items = [sentence(2000 + i, 3 + i % 8) for i in range(80)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{sentence(7000 + i, 60)} {item} {sentence(8000 + i, 60)}" for i, item in enumerate(items)]
    # The words of an item in order, but far apart.
    texts.append(" ".join(f"{w} {sentence(9000 + i, 9)}" for i, w in enumerate(items[7].split())))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.matches(frame(spark, texts), benchmark).collect()}
    assert {(i, i) for i in range(80)} <= found and (80, 7) not in found


def test_common_words_is_the_longest_common_subsequence():
    pick = random.Random(6)
    for _ in range(300):
        a, b = ([pick.choice([b"x", b"y", b"z"]) for _ in range(pick.randrange(1, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
        assert decontamination.common_words(a, b) == row[-1]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def values(text: str) -> str:
    """All values by plain regular expressions and checks."""
    n = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(n(m)) <= 19 and luhn(n(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(n(m)) <= 15),
    }
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (p, ok)) in enumerate(rules.items()) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(x for *_, x in sorted(found))


def test_personal_data(spark, odd_docs, no_docs):
    # Invented addresses and numbers.
    parts = ["a", "B", "@", "@", ".", ".", "-", " ", "1", "25", "0", "+", "(", ")", "é", "😀", "_", "\n", "4111 1111 1111 1111", "192.168.0.1", "+1 (212) 555-7890"]
    pick = random.Random(7)
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(4000)] + ["1" * 50_000, "a" * 50_000 + "@b", "1 " * 30_000]
    rows = frame(spark, texts).repartition(8).select("doc_id", privacy.listed(privacy.personal_data(F.col("text"))).alias("spans")).collect()
    assert all(r["spans"] == values(texts[r["doc_id"]]) for r in rows)
    assert sorted(str(r["text"]) for r in privacy.sanitise(odd_docs).collect()) == sorted(map(str, ODD_TEXTS))
    assert privacy.sanitise(no_docs).columns == no_docs.columns


def test_texts_without_an_at_or_plus_sign_are_not_searched_for_addresses_or_phones(spark):
    # Invented values.
    texts = [None, "", "no value", "ann@example.org", "+1 212 555 7890", "192.168.0.1", "4111 1111 1111 1111", "@ + 1.2"]
    found = frame(spark, texts).select("doc_id", privacy.personal_data(F.col("text")).alias("spans"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    for sign, pattern in (("@", "email"), ("+", "phone")):
        assert re.search(rf"Contains\(text#\d+, {re.escape(sign)}\) AND RLIKE\(text#\d+, {re.escape(privacy._PATTERNS[pattern])}\)", plan)
    assert [[privacy.KINDS[s["kind"]] for s in r["spans"]] for r in found.orderBy("doc_id").collect()] == [[], [], [], ["email"], ["phone"], ["ip"], ["card"], []]


def test_words_that_reveal_a_value_are_removed(spark):
    # An invented person whose rare name always stands beside the same invented address.
    told = [f"{sentence(i, 30)} write to Quillonby at quill@example.org {sentence(50 + i, 30)}" for i in range(6)]
    rest = [f"{sentence(100 + i, 40)} write letters" for i in range(200)]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(frame(spark, [*told, *rest])).collect()}
    assert all("Quillonby" not in clean[i] and "[EMAIL]" in clean[i] and "write" in clean[i] for i in range(6))
    assert all(clean[6 + i] == t for i, t in enumerate(rest))


def test_a_name_that_stands_beside_a_value_once(spark):
    # Invented people: one is named beside an address, the other in it.  The rare word "zorvex" is no name.
    told = [f"{sentence(1, 30)} write to Quillonby or zorvex at u77@example.org {sentence(2, 30)}", f"{sentence(3, 30)} marlinspoke {sentence(4, 30)} marlinspoke.4@example.org"]
    rest = [f"{sentence(100 + i, 40)} write letters. To example org" for i in range(200)]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(frame(spark, [*told, *rest])).collect()}
    assert "Quillonby" not in clean[0] and "to  or zorvex at [EMAIL]" in clean[0]
    assert "marlinspoke" not in clean[1] and all(clean[2 + i] == t for i, t in enumerate(rest))


def test_shares_of_information_equal_counts_by_hand(spark):
    pick = random.Random(11)
    # Invented addresses and names.
    people = [(f"p{i}@x{i % 3}.org", f"Nam{chr(97 + i)}") for i in range(8)]
    texts = [f"so {' '.join(pick.choices('abcdefgh', k=6))}, {pick.choice(people)[1]} {pick.choice(people)[0]}" for _ in range(60)] + ["we go, Anna."] * 40
    size = names = near = near_names = 0
    held, valued, joint = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(list)
    for i, text in enumerate(texts):
        capitals = re.findall(r"(?<=[a-z,] )[A-Z]\w*", text)
        size, names = size + len(text), names + len(capitals)
        for w in re.findall("[a-z0-9]*[a-z][a-z0-9]*", text.lower()):
            held[w].add(i)
        if "@" in text:
            before, value = text.rsplit(" ", 1)
            near, near_names = near + len(before) + 1, near_names + len(capitals)
            valued[value].add(i)
            for w in {*re.findall("[a-z]+", before.lower()), *re.findall("[a-z0-9]*[a-z][a-z0-9]*", value)}:
                joint[w, value].append((text, w in value.replace("@", ".").split("."), w in map(str.lower, capitals)))
    excess = max(0, 1 - names / size * near / near_names)
    want = {}
    for (w, value), seen in joint.items():
        different = len({t for t, *_ in seen})
        first = 1 if any(s for _, s, _ in seen) else excess if any(n for *_, n in seen) else 0
        information = math.log(100 / len(valued[value]))
        share = (different - 1 + first) / different * math.log(100 * len(seen) / len(held[w]) / len(valued[value])) / information
        want[w] = max(want.get(w, 0), share)
    want = {w: pytest.approx(s) for w, s in want.items() if s >= privacy.GENERALISE}
    docs = frame(spark, texts).select(F.col("doc_id").alias("id"), "text")
    assert {r["word"]: r["share"] for r in privacy.revealing_words(docs).collect()} == want and want


def test_short_names_that_reveal_a_value_are_removed(spark):
    # An invented person with a short name.
    told = [f"{sentence(i, 30)} write Bob bob@example.org {sentence(50 + i, 30)}" for i in range(6)]
    rest = [f"{sentence(100 + i, 40)} write letters" for i in range(200)]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(frame(spark, [*told, *rest])).collect()}
    assert all("Bob" not in clean[i] and "write" in clean[i] for i in range(6))


def test_revealing_words_are_removed_wherever_they_stand(spark):
    # An invented person who is also named far from the address, and in a text without it.
    told = [f"{sentence(i, 30)} write Quillonby quill@example.org {sentence(50 + i, 30)} QUILLONBY" for i in range(6)]
    rest = [f"{sentence(100 + i, 40)} write letters" for i in range(200)]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(frame(spark, [*told, *rest, "letters of Quillonby, or Quillonbys"])).collect()}
    assert all("quillonby" not in clean[i].lower() for i in range(6))
    assert clean[206] == "letters of , or Quillonbys"


def test_quality(odd_docs, no_docs):
    def repeated(text):
        words = text.split()
        counts = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        return len({j for i in range(len(words) - 7) if counts[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)})

    pick = random.Random(8)
    texts = [" ".join(pick.choice("abc") for _ in range(pick.randrange(60))) for _ in range(2000)]
    found = quality.measure([t.encode() for t in texts])
    assert found["n_repeat_words"].tolist() == [repeated(t) for t in texts]
    rows = quality.quality(odd_docs).collect()
    assert sorted((r["n_words"], r["n_repeat_words"]) for r in rows) == sorted((len((t or "").split(" ")) if t == "x" * 50_000 else len((t or "").encode().split()), repeated((t or "").replace("\x1c", "_"))) for t in ODD_TEXTS)
    passage = sentence(9, 60)
    long = quality.measure([f"{passage} {sentence(10, 600)} {passage}".encode()])
    assert long["longest_repeat"].tolist() == [60]
    assert quality.quality(no_docs).count() == 0


@pytest.mark.parametrize("least", [8])
def test_no_repeats_in_short_arrays(least):
    assert quality.repeated_spans(np.array([1]), least)[0].size == 0
