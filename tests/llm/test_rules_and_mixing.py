"""Host rules and source mixing, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import corpus
from circlens.llm.host_rules import judge
from circlens.llm.mixing import mix, mixed_documents, with_sizes

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_measures_match_plain_python(spark):
    texts = [*corpus.ODD, "a b c a b c a b", "x y\nx y\n\n \nx y", "one two three " * 700, corpus.text("en", 3000, 8) + " | # $"]
    rows = {r["doc_id"]: r for r in judge(corpus.documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                    len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
        r = rows[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == expected


def test_a_bad_host_takes_its_good_documents_along(spark):
    good = [corpus.text("en", 60, k) for k in range(120)]
    texts = [*good, *["short"] * 95, *good[:5], "short", good[6]]
    sources = ["good"] * 60 + [None] * 60 + ["bad"] * 100 + ["new"] * 2
    rows = judge(corpus.documents(spark, texts, source=sources)).orderBy("doc_id").collect()
    assert all(r["kept"] for r in rows[:120])
    assert not any(r["kept"] for r in rows[120:220]) and rows[218]["base_failed"] is False
    assert rows[221]["kept"]  # one failure in two documents proves little
    assert judge(corpus.documents(spark, [])).count() == 0


def test_mix_meets_its_targets(spark):
    texts = [" ".join(["w"] * (1 + k * k % 90)) for k in range(900)] + [None, ""] + ["w w w"] * 300
    sources = [["a", "b", "c", None][min(k % 7, 3)] for k in range(902)] + ["z"] * 300
    docs = corpus.documents(spark, texts, source=sources)
    rows = mix(with_sizes(docs)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    weight = dict(zip(["a", "b", "c", "z", None], [1, 2, 3, 1, 2]))
    full = set()
    while True:  # share what is left by weight until no source is above its limit
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        expected = {s: 3 * size[s] if s in full else left * weight[s] / sum(w for x, w in weight.items() if x not in full) for s in weight}
        above = {s for s in weight if expected[s] > 3 * size[s] + 1e-9}
        if not above:
            break
        full |= above
    assert all(abs(expected[s] - target[s]) < 1e-6 and abs(taken[s] - target[s]) <= 5 for s in weight)
    again = mix(with_sizes(docs.repartition(7))).select("doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((r["doc_id"], r["copies"]) for r in rows)


def test_short_documents_make_up_for_a_long_one(spark):
    # In each source one document is about as long as all others together.
    sizes = [2000, *[10] * 150, 3000, *[7] * 400, 1500, *[20] * 100]
    sources = ["a"] * 151 + ["b"] * 401 + ["c"] * 101
    rows = mix(with_sizes(corpus.documents(spark, ["w " * n for n in sizes], source=sources))).collect()
    taken, target = Counter(), {r["source"]: r["target"] for r in rows}
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)


def test_mixed_documents_keep_their_columns(spark):
    docs = corpus.documents(spark, ["a b", "c", None], source=["x", "y", "y"]).selectExpr("*", "1 AS size", "2 AS target")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["size"] for r in mixed.collect()} == {1}
    assert mixed_documents(docs.limit(0)).count() == 0
