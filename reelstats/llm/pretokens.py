"""Cut texts into pre-tokens with array operations instead of a regular expression.

The cut is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

applied from left to right.  Every code point becomes one symbol; a symbol is a
function from the state before it to the state after it.  Function composition
is associative, so the states of all positions come from a prefix scan over
numpy arrays.  The scan doubles its reach in each step and stops as soon as
every prefix function is constant, which takes a few steps because no state
depends on more than the last few characters.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

# Symbols.  SPACE and BREAK are the last white-space character before other text.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, SPACE, BREAK = range(8)
# States: nothing open, or the kind of run that is open; SHORT_1 and LONG_2 wait
# for one and two more letters of a contraction such as 't and 'll.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, SPACED, WAIT_1, WAIT_2 = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token starts at this symbol."""
    if symbol == LETTER and state in (WAIT_1, WAIT_2):
        return (CLOSED if state == WAIT_1 else WAIT_1), False
    if symbol in (SPACE, BREAK):
        return (SPACED if symbol == SPACE else CLOSED), True
    if symbol == BLANK:
        return BLANKS, state != BLANKS
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(symbol, OTHERS)
    if state in (run, SPACED):
        return run, False
    return {SHORT: WAIT_1, LONG: WAIT_2}.get(symbol, run), True


@functools.cache
def _tables() -> tuple[np.ndarray, bytes, bytes, bytes, bytes, bytes, int]:
    """Classes of code points, and byte tables: classes below 256, functions of symbols, compositions, constants, starts; the number of functions."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            classes[c] = LETTER if kind == "L" else NUMBER
    classes[WHITE_SPACE] = BLANK
    single = [tuple(_step(s, x)[0] for s in range(8)) for x in range(8)]
    # A text's first symbol forgets the state before it: functions 8 to 15.
    single += [(f[CLOSED],) * 8 for f in single]
    found = list(dict.fromkeys(single))
    for f in found:  # grows while it is read: the closure under composition with one more symbol
        found += [h for g in single if (h := tuple(g[s] for s in f)) not in found]
    number = {f: i for i, f in enumerate(found)}
    compose = [number.get(tuple(g[s] for s in f), 0) for f in found for g in found]
    constant = [f[0] if len(set(f)) == 1 else 255 for f in found]
    starts = [_step(s, x)[1] for s in range(8) for x in range(8)]
    full = [bytes(t) + bytes(256 - len(t)) for t in ([number[f] for f in single], compose, constant, starts)]
    return classes, classes[:256].tobytes(), *full, len(found)


def _look_up(values: np.ndarray, table: bytes) -> np.ndarray:
    """``table[values]`` for arrays of bytes, without widening them."""
    return np.frombuffer(bytearray(values.tobytes().translate(table)), np.uint8)


def cut(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts joined, the start of every pre-token in it, and the start of every text.

    A text never shares a pre-token with the next one; an empty text has none.
    """
    classes, latin, functions, compose, constant, is_start, size = _tables()
    joined = "".join(texts)
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=begins[1:])
    n = len(joined)
    if not n:
        return joined, np.zeros(0, np.int64), begins
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = _look_up(points.astype(np.uint8), latin)
    if not joined.isascii() and len(wide := np.flatnonzero(points > 255)):
        symbols[wide] = classes[points[wide]]
    last = np.zeros(n, bool)
    last[begins[1:][begins[1:] > 0] - 1] = True
    # White space directly before other text of the same document stands alone or joins it.
    blank = symbols == BLANK
    edge = np.flatnonzero(blank[:-1] & ~blank[1:] & ~last[:-1])
    symbols[edge] = np.where(points[edge] == 0x20, SPACE, BREAK)
    for i in np.flatnonzero(points == 0x27):
        end = begins[np.searchsorted(begins, i, "right")]
        if i + 1 < end and joined[i + 1] in SHORT_ENDINGS:
            symbols[i] = SHORT
        elif i + 2 < end and joined[i + 1 : i + 3] in LONG_ENDINGS:
            symbols[i] = LONG
    first = begins[:-1][begins[:-1] < n]
    own = symbols.copy()
    own[first] += 8
    prefix, reach = _look_up(own, functions), 1
    while (state := _look_up(prefix, constant)).max() == 255 and reach < n:
        prefix[reach:] = _look_up(prefix[:-reach] * np.uint8(size) + prefix[reach:], compose)
        reach *= 2
    start = np.zeros(n, np.uint8)
    start[1:] = _look_up(state[:-1] * np.uint8(8) + symbols[1:], is_start)
    start[first] = 1
    return joined, np.flatnonzero(start), begins
