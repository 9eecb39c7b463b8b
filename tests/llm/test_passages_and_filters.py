"""Quoted benchmark texts, periodic runs and overlapping filters, against plain Python."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

import corpus
from circlens.llm import benchmark_matches, periodic_runs
from circlens.llm.filter_audit import failure_cells, filter_audit

WORD = re.compile("[^\x20\x09-\x0D]+")
TEST_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def words_of(text: str | None) -> list[str]:
    return TEST_WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def quoted(text: str | None, items: list[tuple], window: int) -> tuple[int, int, set]:
    """Words, words in quotations, and items, by trying every window at every place."""
    words, hit, found = words_of(text), set(), set()
    for item, test in items:
        test = words_of(test)
        width = min(window, len(test))
        for k, i in itertools.product(range(len(test) - width + 1 if test else 0), range(len(words) - width + 1)):
            if words[i:i + width] == test[k:k + width]:
                hit |= set(range(i, i + width))
                found.add(item)
    return len(words), len(hit), found


def made_up(pick: random.Random, letters: str, most: int) -> str:
    return "".join(pick.choice(letters) + pick.choice([" ", ". ", "\n"]) for _ in range(pick.randint(0, most)))


def test_quotations_equal_a_search_at_every_place():
    pick = random.Random(3)
    for _ in range(300):
        window = pick.choice([2, 3, 5])
        items = [(k, made_up(pick, "abcdAé", 9)) for k in range(pick.randint(0, 5))]
        texts = [made_up(pick, "abcdeBfé9", 30) + (pick.choice(items)[1] if items else "") for _ in range(pick.randint(0, 4))]
        cut = pick.randint(0, len(items))
        blocks = [benchmark_matches.tests_of([k for k, _ in some], [text for _, text in some], window)
                  for some in (items[:cut], items[cut:])]
        rows = benchmark_matches.search([text.encode() for text in texts], blocks).to_pylist()
        assert len(rows) == len(texts)
        for text, row in zip(texts, rows):
            assert (row["n_words"], row["n_hit"], {q["item_id"] for q in row["quotations"]}) == quoted(text, items, window)
            for q in row["quotations"]:
                words, test = words_of(text), words_of(items[q["item_id"]][1])
                a, b, n = q["start"], q["item_start"], q["words"]
                assert words[a:a + n] == test[b:b + n]
                assert a + n == len(words) or b + n == len(test) or words[a + n] != test[b + n]
                assert not a or not b or words[a - 1] != test[b - 1]


def test_documents_that_quote_a_test_go(spark):
    item = corpus.text("en", 30, 1)
    texts = [*corpus.ODD, item.upper(), " ".join(item.split()[3:13]), " ".join(item.split()[3:12]),
             f"{corpus.text('en', 40000, 2)}\n{item}", "two words", "so: Two words!"]
    docs = corpus.documents(spark, texts * 2).withColumn("found", F.lit("kept"))
    items = spark.createDataFrame([(1, item), (1, item), (2, "Two, words"), (3, None), (4, "..."), (None, "сонце")], ITEMS)
    first = len(corpus.ODD)
    kept = benchmark_matches.without_benchmark_texts(docs, items)
    gone = {first, first + 1, first + 3, first + 4, first + 5}
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k in range(2 * len(texts)) if k % len(texts) not in gone]
    rows = {r["doc_id"]: r for r in benchmark_matches.benchmark_matches(docs, items).collect()}
    assert rows[first + 3]["quotations"][0].asDict() == {"item_id": 1, "start": 40000, "item_start": 0, "words": 30}
    assert benchmark_matches.benchmark_matches(docs, items.limit(0)).filter("n_hit = 0 and n_words >= 0").count() == docs.count()
    assert benchmark_matches.benchmark_matches(docs.limit(0), items).count() == 0


def slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by trying every period."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        start = 0
        for equal, part in itertools.groupby(same):
            n = len(list(part))
            stretch = words[start:start + n + period]
            if equal and len(stretch) >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                runs.append((start, len(stretch), period))
            start += n
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_over_all_periods(spark):
    pick = random.Random(5)
    texts = []
    for _ in range(400):
        words = pick.choices("abcde"[:pick.choice([1, 2, 3, 5])], k=pick.randint(0, 60))
        texts.append(pick.choice([" ", "\n"]).join(words + words[:pick.randint(1, 12)] * pick.choice([0, 4, 9]) + words[:3]))
    long = corpus.text("de", 3000, 1)
    texts += [*corpus.ODD, "la " * 50000, f"{long} " * 5 + "end"]
    docs = corpus.documents(spark, texts)
    found = periodic_runs.periodic_runs(docs)
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(found).collect()}
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts[:-2]):
        words = WORD.findall(text or "")
        expected = slow_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in rows[k]["runs"]] == expected
        assert rows[k]["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
        best = min(expected, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        assert (digests[k]["start"], digests[k]["length"], digests[k]["period"]) == best
    assert rows[len(texts) - 2]["runs"] == [(0, 50000, 1)] and rows[len(texts) - 2]["collapsed"] == "la"
    assert rows[len(texts) - 1]["runs"] == [(0, 15000, 3000)] and rows[len(texts) - 1]["collapsed"] == f"{long} end"
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(docs.limit(0))).count() == 0


def test_every_order_of_the_filters(spark):
    pick = random.Random(7)
    texts = [*corpus.ODD, None, "", *[corpus.text("en", pick.choice([20, 99, 100, 200]), pick.randint(1, 20)) for _ in range(60)]]
    texts += [pick.choice([str.upper, str.title, lambda t: t + " #", lambda t: t + " x" * 40])(t) for t in texts[-60:]]
    langs = [pick.choice(["en", "de", "", None]) for _ in texts]
    docs = corpus.documents(spark, texts, lang=langs).withColumn("n_good", F.lit(0))
    docs = docs.union(docs.filter("doc_id = 20"))  # the same row again is no copy of itself
    labels = spark.createDataFrame([(k, int(k % 4 == 2), int(k % 3 == 0)) for k in range(0, len(texts), 2)] * 2 + [(None, 1, 1), (5, None, 1)],
                                   "doc_id long, quality int, toxic int")
    first: dict[str, int] = {}
    for k, text in enumerate(texts):
        first.setdefault(text or "", k)
    rows = []
    for k in [*range(len(texts)), 20]:
        text = texts[k] or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": first[text] < k}
        rows.append((langs[k] or "", {f for f in fails if fails[f]}, k % 4 == 2, k % 6 == 0 or k == 5))
    expected, removed_by = {}, {}
    for part, order in itertools.product({row[0] for row in rows}, map("".join, itertools.permutations("ABCDE"))):
        everyone = left = [row for row in rows if row[0] == part]
        for step, letter in enumerate(order, 1):
            gone, left = [row for row in left if letter in row[1]], [row for row in left if letter not in row[1]]
            failing = [row for row in everyone if letter in row[1]]
            expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(len(row[1]) == 1 for row in failing),
                                           sum(row[2] for row in gone), sum(row[3] for row in gone))
            removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    found = filter_audit(failure_cells(docs, labels)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"],
                                                        r["toxic_lost"]) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert filter_audit(failure_cells(docs.limit(0), labels)).count() == 0
