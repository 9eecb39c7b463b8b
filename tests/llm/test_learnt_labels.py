"""Languages and grades: exact search against brute force, and accuracy on documents that training didn't see."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

import corpus
from circlens.llm import grade_regression, language_spans


def test_languages_of_unseen_and_odd_texts(spark):
    texts = [corpus.text(lang, 60, k) for k in range(60) for lang in ("en", "de")]
    model = language_spans.train(corpus.documents(spark, texts, lang=["en", "de"] * 60))
    mixed = corpus.text("en", 30, 900) + ". " + corpus.text("de", 50, 901)
    unseen = [corpus.text("en", 20, 777), corpus.text("de", 20, 778), mixed, *corpus.ODD]
    rows = (corpus.documents(spark, unseen).select("doc_id", language_spans.language_of(F.col("text"), model).alias("f"))
            .select("doc_id", "f.*").orderBy("doc_id").collect())
    assert [r["lang_pred"] for r in rows[:3]] == ["en", "de", "de"]
    assert [(s["lang"], s["words"]) for s in rows[2]["spans"]] == [("en", 30), ("de", 50)]
    letters = [any(c.isalpha() for c in text or "") for text in corpus.ODD]
    assert [r["lang_pred"] != "und" for r in rows[3:]] == letters
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_marks_alone_are_no_letters(spark):
    texts = [corpus.text(lang, 60, k) for k in range(20) for lang in ("en", "de")]
    model = language_spans.train(corpus.documents(spark, texts, lang=["en", "de"] * 20))
    long = corpus.text("en", 20_000, 5)
    odd = ["\u2764\ufe0f 1\ufe0f\u20e3", "\u0301 \u0301\u0302!", "e\u0301tat \u2764\ufe0f", long]
    rows = corpus.documents(spark, odd).select("doc_id", language_spans.language_of(F.col("text"), model).alias("f")).orderBy("doc_id").collect()
    assert [r["f"]["lang_pred"] == "und" for r in rows] == [True, True, False, False]
    assert [(s["words"], s["letters"]) for s in rows[2]["f"]["spans"]] == [(1, 5)]
    assert rows[3]["f"]["lang_pred"] == "en"
    assert corpus.documents(spark, []).select(language_spans.language_of(F.col("text"), model)).count() == 0


def test_a_model_without_languages_knows_none(spark):
    model = language_spans.train(corpus.documents(spark, ["some text", None]))
    found = corpus.documents(spark, ["some text"]).select(language_spans.language_of(F.col("text"), model)["lang_pred"])
    assert found.first()[0] == "und"


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(3)
    scores = rng.normal(-8, 4, (language_spans.TRIGRAMS, 3)).astype(np.float32)
    model = language_spans.Model(["a", "b", "c"], scores, np.ones((len(language_spans.SCRIPT_NAMES), 3), bool))
    words = language_spans.words_of(["one two three four five six", "", "seven eight", None, "nine"])
    label = language_spans.label_words(words, model)
    each = np.stack([np.add.reduceat(scores[:, k][words.trigrams], words.starts) for k in range(3)], axis=1)

    def total(path, rows):
        return each[rows, list(path)].sum() - language_spans.SWITCH * sum(a != b for a, b in zip(path, path[1:]))

    for text in np.unique(words.text):
        rows = np.flatnonzero(words.text == text)
        best = max(product(range(3), repeat=len(rows)), key=lambda path: total(path, rows))
        assert abs(total(best, rows) - total(tuple(label[rows]), rows)) < 1e-3


def test_grades_of_unseen_texts(spark):
    # Made-up gradings: one word marks the worst texts and repetition the middling ones.
    def graded(k):
        plain = corpus.text("en", 80, k).split()
        return [" ".join([*plain[:40], "badword", *plain[40:]]), "same words " * 40, " ".join(plain)][k % 3]

    docs = corpus.documents(spark, [graded(k) for k in range(600)])
    ratings = docs.select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = grade_regression.train(docs, ratings.filter("doc_id < 450"), n_grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    found = docs.filter("doc_id >= 450").select("doc_id", grade_regression.grade_of(F.col("text"), model, 2).alias("f")).collect()
    right = [r["f"]["kept"] == (r["doc_id"] % 3 == 2) for r in found]
    assert sum(right) / len(right) > 0.95
    odd = corpus.documents(spark, corpus.ODD).select(grade_regression.grade_of(F.col("text"), model, 2).alias("f")).collect()
    assert all(0 <= r["f"]["expected_grade"] <= 2 for r in odd)


def test_no_small_change_improves_fitted_grades():
    """The fitted weights and thresholds lie at the minimum of the penalised loss, written out here for each document."""
    rng = np.random.default_rng(5)
    documents = [np.flatnonzero(rng.random(6) < 0.4).astype(np.int32) for _ in range(600)]
    effect = np.array([1.5, -1.5, 0.8, 0, 0, -0.5])
    grades = np.digitize([effect[x].sum() + rng.logistic() for x in documents], [-1, 0.5, 2])
    model = grade_regression.fit(documents, grades, 4)

    def loss(weights, thresholds):
        total = 0.0
        for words, grade in zip(documents, grades):
            at_least = [1, *(1 / (1 + np.exp(thresholds - weights[words].sum()))), 0]
            total -= np.log(at_least[grade] - at_least[grade + 1])
        return total / len(grades) + grade_regression.SPARSITY / np.sqrt(len(grades)) * np.abs(weights).sum()

    weights, thresholds = model.weights[:6].astype(float), model.thresholds
    assert not model.weights[6:].any() and (np.diff(thresholds) > 0).all()
    best = loss(weights, thresholds)
    for change in (-0.1, 0.1):
        assert all(loss(weights + change * one, thresholds) > best for one in np.eye(6))
        assert all(loss(weights, thresholds + change * one) > best for one in np.eye(3))


def test_without_ratings_everything_is_kept(spark):
    docs = corpus.documents(spark, ["a", None])
    ratings = spark.createDataFrame([(0, None), (99, 1)], "doc_id long, grade int")
    model = grade_regression.train(docs, ratings, n_grades=3)
    assert model is None
    assert [r[0] for r in docs.select(grade_regression.grade_of(F.col("text"), model, 2)["kept"]).collect()] == [True, True]
