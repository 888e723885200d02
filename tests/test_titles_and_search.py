"""Near titles, text search and film counts of any period, against brute-force versions; titles and texts are made up for the test."""

from __future__ import annotations

import io
import math
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from reelstats.operators import approx, search, titles
from reelstats.sources.tables import read_snapshots
from tests.compare import rows_of


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plan_of(df) -> str:
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_near_titles_equal_all_pairs(spark):
    pick = random.Random(5)
    texts = {"", "ab", "abcd", "abce", "éclair", "eclair", "龙夜雪的梦", "龙夜雪的夢", "x" * 900, "x" * 700 + "y" * 100}
    for _ in range(60):
        title = "".join(pick.choices("abc 龙", k=pick.choice([4, 5, 6, 8, 9, 10, 15, 33, 70])))
        texts.add(title)
        for _ in range(3):
            at = pick.randrange(len(title) + 1)
            title = title[:at] + pick.choice(["", "z", "龙龙"]) + title[at + pick.randrange(3) :]
            texts.add(title)
    rows = list(enumerate(sorted(texts)))
    want = set()
    for i, a in rows:
        for j, b in rows[i + 1 :]:
            allowed = max(len(a), len(b)) // 5
            if abs(len(a) - len(b)) <= allowed and edits(a, b) <= allowed:
                want.add((i, j, edits(a, b)))
    assert len(want) > 80
    assert set(map(tuple, titles.near_titles(spark.createDataFrame(rows, "id long, title string")).collect())) == want


def test_titles_meet_only_where_the_edits_left_allow_it(spark):
    # A piece that moved by one place, or that follows a changed one, needs the only edit that eight characters allow.
    rows = [(1, "abcdefgh"), (2, "abcdefgx"), (3, "xabqrstu"), (4, "mnopefwv"), (5, None), (6, "")]
    met = titles.meeting_titles(spark.createDataFrame(rows, "id long, title string"))
    assert list(map(tuple, met.collect())) == [(1, 2)]


def test_near_titles_ignore_case_and_count_films(spark):
    films = [(3, "Night Train"), (1, "NIGHT  train "), (2, "Night Trains"), (4, "Day"), (5, None), (6, " ")]
    got = titles.near_title_films(spark.createDataFrame(films, "movie_id long, title string")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 2, 1)]


def test_titles_do_not_pass_through_the_driver(spark):
    films = spark.createDataFrame([(1, "Night Train"), (2, "Night Trains")], "movie_id long, title string")
    plan = plan_of(titles.near_title_films(films))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_works_do_not_pass_through_the_driver(spark, scratch_dir):
    films = [(1, "Night Train", 1990, 5), (2, "Night Trains", 1990, 6)]
    films = spark.createDataFrame(films, "movie_id long, title string, year int, crawled_at long")
    found = titles.film_works(films)
    found.write.parquet(f"{scratch_dir}/works")
    for df in (found, titles.newest_of_work(films, spark.read.parquet(f"{scratch_dir}/works"))):
        plan = plan_of(df)
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_works_equal_chains_of_near_titles(spark):
    pick = random.Random(8)
    films = [(900, "Lone", None), (901, "Lone", None), (902, " ", 1990), (903, "\u3000", 1990), (904, None, 1990), (905, "Lone", 1900), (906, "Lone", 1900)]
    for _ in range(25):
        title = "".join(pick.choices("abc 龙", k=12)).strip() + "q"
        for _ in range(8):  # each film's title differs a little from the one before
            films.append((len(films), pick.choice([title, title.upper(), f" {title}\n"]), pick.choice([1990, 1990, 1990, 1991])))
            at = pick.randrange(len(title))
            title = title[:at] + pick.choice("xyz") + title[at + 1 :]
    films = [(i, t, y) for i, t, y in pick.sample(films, len(films))]
    forms = {i: re.sub(r"\s+", " ", t or "").strip().lower() for i, t, _ in films}
    work = {i: i for i, *_ in films}
    for i, _, y in films:
        for j, _, z in films:
            a, b = forms[i], forms[j]
            if i < j and y == z and (y or 0) > 1900 and a and b and abs(len(a) - len(b)) <= 3 and edits(a, b) <= max(len(a), len(b)) // 5:
                low, high = sorted((work[i], work[j]))
                work = {k: low if w == high else w for k, w in work.items()}
    sizes = Counter(work.values())
    assert max(sizes.values()) > 4
    frame = spark.createDataFrame(films, "movie_id long, title string, year int")
    got = titles.film_works(frame).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(((i, t, y, work[i], sizes[work[i]]) for i, t, y in films), key=lambda r: r[0])
    newest = titles.newest_of_work(frame.withColumn("crawled_at", F.col("movie_id") % 2), titles.film_works(frame)).collect()
    assert {r.work_id: r.movie_id for r in newest} == {w: max((i % 2, -i, i) for i in work if work[i] == w)[2] for w in sizes}


def test_search_equals_scores_by_hand(spark, scratch_dir):
    texts = {1: "Ka lo, ka!", 2: "lo 龙夜 lo x9", 3: None, 4: "...", 5: "KA", 6: "夜夜 été", 7: "other words only", 8: "ka"}
    films = spark.createDataFrame([(i, f"t{i}", t) for i, t in texts.items()], "movie_id long, title string, summary string")
    search.write_index(films, f"{scratch_dir}/index")
    split = {i: re.findall("[龙夜]|[a-z0-9é]+", (t or "").lower().replace("é", "é")) for i, t in texts.items()}
    split = {i: Counter(t) for i, t in split.items() if t}
    mean = sum(t.total() for t in split.values()) / len(split)
    questions = ["ka LO ka", "夜 ÉTÉ", "zzzz", ""]
    want = []
    for question, words in zip(questions, (["ka", "lo"], ["夜", "été"], ["zzzz"], []), strict=True):
        scores = {}
        for word in words:
            n = sum(word in t for t in split.values())
            for i, t in split.items():
                if f := t[word]:
                    rarity = math.log(1 + (len(split) - n + 0.5) / (n + 0.5))
                    scores[i] = scores.get(i, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * t.total() / mean)
        best = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:2]
        want += [(question, k + 1, i, f"t{i}", pytest.approx(scores[i], abs=1e-6)) for k, i in enumerate(best)]
    got = sorted(map(tuple, search.search_index(spark, f"{scratch_dir}/index", questions, most=2).collect()), key=lambda r: (questions.index(r[0]), r[1]))
    assert got == want


def test_terms_are_counted_text_by_text(spark):
    texts = {1: ["b", "a", "b", "é", "b"], 2: ["x"], 3: ["夜", "夜"]}
    films = spark.createDataFrame([(i, len(t), t) for i, t in texts.items()], "movie_id long, length int, terms array<string>")
    got = search.postings(films)
    assert sorted(map(tuple, got.collect())) == sorted((i, len(t), term, n) for i, t in texts.items() for term, n in Counter(t).items())
    assert not re.search("Aggregate|Exchange", plan_of(got))


def test_large_indexes_are_written_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(search, "TASK_ROWS", 100)
    films = spark.range(300).selectExpr("id AS movie_id", "'t' AS title", "concat('ka lo w', id) AS summary")
    search.write_index(films, f"{scratch_dir}/index")
    files = spark.read.parquet(f"{scratch_dir}/index/postings").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 5 and max(r["count"] for r in files) < 200
    got = search.search_index(spark, f"{scratch_dir}/index", ["ka w7"], most=2).collect()
    assert sorted((r["rank"], r.movie_id) for r in got) == [(1, 7), (2, 0)]


def test_rolling_film_counts(spark, small_dir):
    events = read_snapshots(spark, small_dir).where("dayofyear(crawled_at) NOT BETWEEN 100 AND 140")
    days: dict = {}
    for day, film in rows_of(events.selectExpr("to_date(crawled_at)", "movie_id").distinct().collect()):
        days.setdefault(day.toordinal(), set()).add(film)
    sketches = approx.daily_film_sketches(events.unionByName(events.limit(500)))
    got = approx.rolling_films(sketches).collect()
    assert [r.day.toordinal() for r in sorted(got)] == list(range(min(days), max(days) + 1))

    def exact(last, length):
        return len(set().union(*(days.get(d, set()) for d in range(last - length + 1, last + 1))))

    for r in got:
        for length, found in ((7, r.films_7d), (30, r.films_30d)):
            want = exact(r.day.toordinal(), length)
            assert abs(found - want) <= max(1, 0.05 * want)
    year = approx.films_in_period(sketches, "2026-01-01", "2026-12-31").first().films
    assert abs(year - len(set().union(*days.values()))) < 0.05 * year
    assert approx.films_in_period(sketches, "2020-01-01", "2020-12-31").first().films == 0
