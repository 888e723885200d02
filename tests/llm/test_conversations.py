"""Conversation repair against a search over all edits; all turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

from reelstats.llm import conversations

FREE = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def searched(turns):
    """Least (cost, letters) and the repaired turns, trying all edits in order of cost and then of letters."""
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, letters, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, letters, out
        role, after = FREE[state]
        heapq.heappush(queue, (cost + 5, letters + "I", at, after, (*out, (role, ""))))
        if at < len(turns):
            own, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                heapq.heappush(queue, (cost + extra + 1, letters + "R", at + 1, after, (*out, (role, text))))
                if (own[:1], state) in KEPT:
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, KEPT[own[:1], state], (*out, (own, text))))


def expected(rows):
    """The result for one conversation's ``turn, role, text`` rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    cost, letters, out = searched(turns)
    faults = [sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults, illegal, cost, letters), hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()


def test_repair_equals_a_search_over_all_edits(spark):
    pick = random.Random(5)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = [None, "", " \n", "Yes.", "No!", "cut off", "Why? \t", "　", "漢字。"]
    rows = [(c, pick.choice([None, *range(6)]), pick.choice(roles[: 2 + c % 5]), pick.choice(texts) if pick.random() < 0.6 else f"Text {pick.random()}.") for c in range(300) for _ in range(pick.randrange(1, 12))]
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello.")]
    # Long runs: of equal turns, of turns that all are cut off, and of users only.
    rows += [(1000, 7, "user", "Again.")] * 700 + [(1001, k, "user", f"part {k}") for k in range(300)] + [(1002, k, "user", f"Question {k}?") for k in range(301)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = conversations.find_faults(turns).cache()
    hashed = {r["conv_id"]: r["repaired_sha256"] for r in conversations.digests(conversations.repair(turns, found)).collect()}
    by_id = defaultdict(list)
    for conv_id, *row in rows:
        by_id[conv_id].append(row)
    assert {r[0]: (tuple(r[1:]), hashed[r[0]]) for r in found.collect()} == {c: expected(r) for c, r in by_id.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string, audit int")
    found = conversations.find_faults(turns)
    assert found.count() == conversations.digests(conversations.repair(turns, found)).count() == 0


def test_repaired_turns_can_be_looked_through(spark):
    turns = spark.createDataFrame([("a", 1, "user", "Hi."), ("a", 2, "user", "Hi."), ("a", 3, "user", "What?")], "conv_id string, turn int, role string, text string")
    rows = conversations.repair(turns, conversations.find_faults(turns)).orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in rows] == [("K", "user", "Hi."), ("D", "user", "Hi."), ("R", "assistant", "What?")]
