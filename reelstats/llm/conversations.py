"""Repair of conversations whose turns are damaged, at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Edits keep a turn, give it another role, delete it or insert an
empty one, each at a price.  What is allowed next depends on four states, so a
turn is a 4 x 4 matrix of least costs, and turns in a row are a min-plus product.
Equal neighbours form one run, whose matrix comes from cached powers of two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.llm.common import slices

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States: nothing yet, after a system, a user and an assistant turn.  A turn of free role leads to:
FREE = (2, 2, 3, 2)
#: Where a turn that keeps its role leads, by the role's first letter.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: What it costs to complete a conversation from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40
ROLES = {2: "user", 3: "assistant"}

Costs = tuple[int, ...]
Runs = tuple[tuple[str, int], ...]


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Letter, price and next state of each edit of a turn, letters in order.

    ``turn`` is the first letter of its role and then ``t`` if its text is cut off; ``x`` is a turn that has to go.
    """
    found = [("D", DELETE, state)]
    if turn != "x":
        extra = CUT_OFF if turn.endswith("t") else 0
        after = KEPT.get(turn[0], {}).get(state)
        found += [("K", extra, after)] if after is not None else []
        found.append(("R", REROLE + extra, FREE[state]))
    return found


def _product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)) for row in a)


@lru_cache(10_000)
def _power(turn: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2 ** ``exponent`` equal turns, insertions before each included."""
    if exponent:
        half = _power(turn, exponent - 1)
        return _product(half, half)
    rows = []
    for state in range(4):
        costs, paid = [NEVER] * 4, 0
        for _ in range(4):
            for _, price, after in _edits(turn, state):
                costs[after] = min(costs[after], paid + price)
            state, paid = FREE[state], paid + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


def _before(turn: str, length: int, after: Costs) -> Costs:
    """Costs to go from each state before a run, from those after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = tuple(min(x + y for x, y in zip(row, after, strict=True)) for row in _power(turn, k))
    return after


@lru_cache(10_000)
def _choices(turn: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The letters of the cheapest edits of a run, the least in ASCII order among them, and the state they lead to.

    Halves of a run mostly meet the same state and costs, so a long one takes few steps.
    """
    if length > 1:
        half = length // 2
        letters, state = _choices(turn, half, state, _relative(_before(turn, length - half, after)))
        rest, state = _choices(turn, length - half, state, after)
        return letters + rest, state
    letters, to_go = "", _before(turn, 1, after)
    while True:
        options = [*_edits(turn, state), ("I", INSERT, -1)]
        letter, _, following = min(o for o in options if o[1] + (to_go[FREE[state]] if o[0] == "I" else after[o[2]]) == to_go[state])
        letters += letter
        if letter != "I":
            return letters, following
        state = FREE[state]


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(10_000)
def cheapest(runs: Runs) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, given as runs of equal turns."""
    to_go = [AT_END]
    for turn, length in reversed(runs):
        to_go.append(_before(turn, length, to_go[-1]))
    letters, state = [], 0
    for (turn, length), after in zip(runs, to_go[-2::-1], strict=True):
        part, state = _choices(turn, length, state, _relative(after))
        letters.append(part)
    return to_go[-1][0], "".join(letters) + "I" * (AT_END[state] // INSERT)


class _Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.role = None
        self.runs: list[list] = []

    def add(self, turn: int | None, role: str, blank: bool, seen: bool, cut_off: bool, copies: int) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        self.illegal += (self.role is not None and self.role + role not in ("su", "ua", "au")) + copies - 1
        self.role = role
        fresh = int(not blank and not seen)
        self.blank += copies if blank else 0
        self.duplicate += 0 if blank else copies - fresh
        self.truncated += fresh and cut_off
        for symbol, length in (((role if role in KEPT else "o") + "t" * cut_off, fresh), ("x", copies - fresh)):
            if length and self.runs and self.runs[-1][0] == symbol:
                self.runs[-1][1] += length
            elif length:
                self.runs.append([symbol, length])

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest(tuple(map(tuple, self.runs)))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _ordered(turns: DataFrame) -> DataFrame:
    """NULL roles and texts as one space, and a key of the text, which orders turns of the same number."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_key"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text_key")


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _schemas(turns: DataFrame, rest: str) -> tuple[T.StructType, pa.Schema]:
    """The schema of a result for Spark and for Arrow: ``conv_id`` as in ``turns``, and the ``rest``."""
    columns = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(rest).fields])
    return columns, to_arrow_schema(columns)


def find_faults(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` (``conv_id, turn, role, text``) and its cheapest repair.

    Turns are taken by number, those without one first, then by role and text.
    A turn is ``blank`` without a visible character, else ``duplicate`` if its
    role and text came before, else ``truncated`` if it doesn't end in ``.``,
    ``!`` or ``?``.  ``gaps`` counts missing numbers, ``illegal`` neighbours whose
    roles don't follow each other.  ``audit`` has a letter for each edit: Keep,
    Rerole, Delete, Insert.  NULL roles and texts count as one space.

    Only marks of a few bytes are put in order here, not texts, and copies of a
    turn are counted before that.  A conversation's marks meet in one task, which
    holds its audit: one letter a turn, as the result does.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    marks = _ordered(turns).select("conv_id", "turn", "role", "text_key", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut_off"))
    marks = marks.groupBy("conv_id", "turn", "role", "text_key", "blank", "cut_off").agg(F.count("*").alias("copies"))
    earlier = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.asc_nulls_first("turn"))
    marks = _in_order(marks.withColumn("seen", F.row_number().over(earlier) > 1))
    columns, schema = _schemas(turns, ", ".join(f"{c} long" for c in COUNTS) + ", audit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, now, current = [], None, None
        for batch in batches:
            for conv_id, *mark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv_id != now:
                    if current:
                        found.append((now, *current.result()))
                    now, current = conv_id, _Conversation()
                current.add(*mark)
            if found:
                yield _packed(found, schema)
                found = []
        if current:
            yield _packed([(now, *current.result())], schema)

    return marks.select("conv_id", "turn", F.left("role", F.lit(1)), "blank", "seen", "cut_off", "copies").mapInArrow(run, columns)


def repair(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Every turn of ``turns`` with the ``edit`` that ``found``, the result of ``find_faults``, has for it, and the inserted turns.

    Rows of a conversation follow each other in the order of their ``place``.
    Deleted turns (edit ``D``) come with their old role and text, so that the
    change can be looked through; the others are the repaired conversation.
    Texts pass through the task one by one, however long a conversation is.
    """
    kind = turns.schema["turn"].dataType
    audits = found.select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(kind).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(b"").alias("text_key"))
    rows = _in_order(audits.unionByName(_ordered(turns).withColumn("is_turn", F.lit(1))), "is_turn")
    columns, schema = _schemas(turns, "place long, edit string, role string, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, state = None, "", 0, 0
        for batch in slices(batches):
            done = []

            def insert(conv_id=conv_id) -> None:
                nonlocal at, state
                while audit[at : at + 1] == "I":
                    at, state = at + 1, FREE[state]
                    done.append((conv_id, at, "I", ROLES[state], ""))

            for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not is_turn:
                    audit, at, state = text, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = FREE[state] if edit == "R" else KEPT[role[0]][state]
                    done.append((conv_id, at, edit, ROLES[state] if edit == "R" else role, text))
                insert(conv_id)
            if done:
                yield _packed(done, schema)

    return rows.select("conv_id", "is_turn", "role", "text").mapInArrow(run, columns)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation in the result of ``repair``: its turns as ``role:text``, joined by line breaks.

    Reads the rows as ``repair`` leaves them, in order, and holds one at a time.
    """
    columns, schema = _schemas(repaired, "repaired_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hashed, empty, found = None, None, True, []
        for batch in batches:
            for conv_id, place, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    if hashed:
                        found.append((now, hashed.hexdigest()))
                    now, hashed, empty = conv_id, hashlib.sha256(), True
                if edit != "D":
                    hashed.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            if found:
                yield _packed(found, schema)
                found = []
        if hashed:
            yield _packed([(now, hashed.hexdigest())], schema)

    return repaired.mapInArrow(run, columns)
