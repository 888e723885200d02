"""Find and remove personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Then the
corpus is asked what the words around them reveal: the pointwise mutual
information of a word and a value, relative to the information content of the
value, is near one if whoever reads the word can tell the value.  Such words
are removed; words that narrow the value down are cut to their first letter.

Any rare word that happens to stand beside a value once would seem to reveal it.
So the first text in which the two meet counts only as far as words written alike
are found near values more often than chance has it: names are, in most corpora,
other words are not.  A word that the value itself spells, such as the name in
an address, counts in full.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, stored

# Possessive quantifiers and look-behinds keep long runs of digits or letters linear.
# A look-ahead to the first character is cheap and comes before a look-behind, which is not.
_LOCAL = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # A whole run of digits with single separators, if it has 14 to 19 digits.
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters that every match of a pattern holds; most texts lack them and need no search.
_SIGNS = {"email": "@", "phone": "+"}
KINDS = [*_PATTERNS, "term"]
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?+"
IP_IN_RANGE = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

#: Words within this many characters of a value are its context.
CONTEXT = 60
#: A whole run of letters and digits with a letter in it, of any length: names can be short.
TERM = r"(?<![\p{L}\p{N}])\p{N}*+\p{L}[\p{L}\p{N}]*+"
#: A word written like a name: a capital within a sentence.
NAME = r"(?=\p{Lu})(?<=[\p{Ll},;:] )\p{Lu}[\p{L}\p{N}]*+"
#: Shares of a value's information content from which a word is removed or generalised.
REMOVE, GENERALISE = 0.95, 0.85
_SPAN = "struct<start: int, kind: int, end: int, found: string>"


def _matches(text: Column, pattern: str | Column, kind: int, sign: str = "") -> Column:
    """All matches as structs of start, kind, end (code points, end exclusive) and the matched text.

    Only texts that contain ``sign`` are searched.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1), lambda found, gap: F.struct(found.alias("found"), F.char_length(gap).alias("gap")))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + x["gap"]
        end = begin + F.char_length(x["found"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    # The text after the last match has no match beside it.
    real = F.filter(pairs, lambda x: x["found"].isNotNull())
    return F.when(F.contains(text, F.lit(sign)) & F.rlike(text, pattern), F.aggregate(real, start, add, lambda x: x["spans"])).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    places = F.split(F.reverse(_digits(found)), "")
    values = F.transform(places, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(IP_IN_RANGE),
    "card": _luhn,
    "phone": lambda found: F.char_length(_digits(found)).between(10, 15),
}


def personal_data(text: Column) -> Column:
    """Valid values of all four kinds in ``text``, by start and kind."""

    def valid(kind: str) -> Callable[[Column], Column]:
        return lambda s: _VALID[kind](s["found"])

    return F.array_sort(F.concat(*[F.filter(_matches(text, p, k, _SIGNS.get(kind, "")), valid(kind)) for k, (kind, p) in enumerate(_PATTERNS.items())]))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def _context(text: Column, span: Column) -> tuple[Column, Column]:
    """The text near a value, before and after it, without words that the limit cuts."""
    low = F.greatest(span["start"] - CONTEXT, F.lit(0))
    # One more character on each side tells whether a word is cut.
    left = F.when(low > 0, F.regexp_replace(F.substring(text, low, span["start"] - low + 1), r"^[\p{L}\p{N}]++", "")).otherwise(F.substring(text, F.lit(1), span["start"]))
    right = F.substring(text, span["end"] + 1, F.lit(CONTEXT + 1))
    right = F.when(F.char_length(right) > CONTEXT, F.regexp_replace(right, r"[\p{L}\p{N}]++$", "")).otherwise(right)
    return left, right


def _contexts(docs: DataFrame) -> DataFrame:
    """One row for each value in a text: ``id, text_hash, value``, size and number of names of its surroundings, and its ``words``.

    Each word is in lower case, ``named`` if it is written like a name there and
    ``spelled`` if it stands in the value itself.
    """
    found = docs.select("id", "text", F.xxhash64("text").alias("text_hash"), F.explode(personal_data(F.col("text"))).alias("mention"))
    left, right = _context(F.col("text"), F.col("mention"))
    near = found.select("id", "text_hash", F.lower("mention.found").alias("value"), left.alias("left"), right.alias("right"))
    names = F.transform(F.concat(*[F.regexp_extract_all(c, F.lit(NAME), F.lit(0)) for c in ("left", "right")]), F.lower)
    near = near.select("*", names.alias("capitals"))

    def marked(words: Column, spelled: bool) -> Column:
        return F.transform(F.transform(words, F.lower), lambda w: F.struct(w.alias("word"), F.array_contains("capitals", w).alias("named"), F.lit(spelled).alias("spelled")))

    words = F.concat(marked(F.concat(_words(F.col("left")), _words(F.col("right"))), False), marked(_words(F.col("value")), True))
    return near.select("id", "text_hash", "value", (F.char_length("left") + F.char_length("right")).alias("size"), F.size("capitals").alias("names"), words.alias("words"))


def revealing_words(docs: DataFrame) -> DataFrame:
    """``word, share``: words that reveal a value near them, with the largest share of a value's information.

    ``docs`` has ``id`` and ``text``.  Document frequencies of words and values,
    their joint frequency and the frequency of names cover the whole corpus.
    Words are counted within partitions before they are shuffled.
    """
    contexts = stored(_contexts(docs), "contexts")
    total, size, names = docs.agg(F.count("*"), F.sum(F.char_length("text")), F.sum(F.regexp_count("text", F.lit(NAME)))).first()
    near_size, near_names = contexts.agg(F.sum("size"), F.sum("names")).first()
    # The share of names near values that chance does not explain.
    excess = max(0.0, 1 - names / size * near_size / near_names) if near_names else 0.0
    words = F.inline("words")
    mentions = contexts.select("id", "text_hash", "value", words).groupBy("value", "word", "id", "text_hash").agg(F.bool_or("named").alias("named"), F.bool_or("spelled").alias("spelled"))
    joint = mentions.groupBy("value", "word", "text_hash").agg(F.count("*").alias("both"), F.bool_or("named").alias("named"), F.bool_or("spelled").alias("spelled"))
    joint = joint.groupBy("value", "word").agg(F.sum("both").alias("both"), F.count("*").alias("texts"), F.bool_or("named").alias("named"), F.bool_or("spelled").alias("spelled"))
    values = contexts.select("id", "text_hash", "value").distinct().groupBy("value").agg(F.count("*").alias("value_docs"))
    counts = docs.select(F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("word")).groupBy("word").agg(F.count("*").alias("word_docs"))
    information = F.log2(F.lit(float(total)) / F.col("value_docs"))
    mutual = F.log2(F.lit(float(total)) * F.col("both") / (F.col("word_docs") * F.col("value_docs")))
    first = F.when(F.col("spelled"), 1.0).when(F.col("named"), excess).otherwise(0.0)
    tied = (F.col("texts") - 1 + first) / F.col("texts")
    rules = joint.where(tied >= GENERALISE).join(values, "value").join(counts, "word").where(information > 0)
    return rules.groupBy("word").agg(F.max(tied * mutual / information).alias("share")).where(F.col("share") >= GENERALISE)


def revealing_terms(docs: DataFrame) -> DataFrame:
    """The revealing words that each text holds, near a value or not: ``id, text_hash, removed, generalised``.

    The last two are patterns that match these words as they are spelled in the text, or NULL.
    """
    rules = stored(revealing_words(docs), "revealing_words")
    held = docs.select("id", F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(_words(F.col("text")))).alias("found"))
    held = held.withColumn("word", F.lower("found")).join(rules, "word")

    def pattern(chosen: Column) -> Column:
        found = F.collect_set(F.when(chosen, F.col("found")))
        return F.when(F.size(found) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(found, "|"), F.lit(r")(?![\p{L}\p{N}])")))

    remove = F.col("share") >= REMOVE
    return held.groupBy("id", "text_hash").agg(pattern(remove).alias("removed"), pattern(~remove).alias("generalised"))


def _terms(text: Column) -> Column:
    """Places of the revealing words in ``text``, with what replaces them."""

    def places(pattern: str, what: Callable[[Column], Column]) -> Column:
        return F.transform(_matches(text, F.col(pattern), len(_PATTERNS)), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), what(s["found"]).alias("found")))

    # Very many words share a first letter.
    return F.concat(places("removed", lambda found: F.lit("")), places("generalised", lambda found: F.concat(F.left(found, F.lit(1)), F.lit("."))))


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row), ``text``, ``base`` and ``spans`` for every row of ``docs``.

    ``base`` holds the values that the patterns find, ``spans`` also the words
    that reveal them; both are arrays of ``start, kind, end, found`` in the order
    of the text, ``kind`` numbering ``KINDS``.  NULL counts as an empty text and
    has no spans.  Equal rows get equal spans; other columns are only carried.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    terms = stored(revealing_terms(rows.select("id", "text")), "revealing_terms").select(F.col("id").alias("of"), "text_hash", "removed", "generalised")
    same = F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_hash"))
    found = rows.join(terms, same, "left").select("row", "text", F.when(F.col("text_hash").isNotNull(), _terms(F.col("text"))).alias("terms"), personal_data(F.col("text")).alias("base"))
    free = F.filter("terms", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.select("row", "text", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", free))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced: values by their kind in brackets, revealing words by nothing or their first letter."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(so_far: Column, s: Column) -> Column:
        label = F.when(s["kind"] == len(_PATTERNS), s["found"]).otherwise(F.get(names, s["kind"]))
        kept = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        # A span that overlaps the one before only moves the end.
        after = F.when(s["start"] >= so_far["at"], F.concat(so_far["text"], kept, label)).otherwise(so_far["text"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), after.alias("text"))

    return F.aggregate(spans, start, add, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.lit(2147483647))))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing words taken out of ``text_col``; NULL texts stay NULL."""
    clean = F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("row")[text_col])
    return with_spans(docs, id_col, text_col).select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(_PATTERNS)]
    return found.select("row.doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
