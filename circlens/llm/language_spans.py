"""The languages of a text, span by span.

A model holds, for each language, how likely each letter trigram is.  In a text,
the script of a word narrows its candidates to the languages that use that
script; the trigrams then score each candidate.  Viterbi picks the sequence of
languages with the best total, where changing the language between two words
costs ``SWITCH``, so a foreign name doesn't start a span but a foreign sentence does.

Everything is counted over code point arrays of many texts at once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm.storage import documents, release_memory

#: First code points of the scripts that are told apart, and the number of each script; 0 is any other.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
#: Rows of the table that trigrams are hashed into.
TRIGRAMS = 1 << 16
#: A language is a candidate for a script if it has this share of the script's words or of its own.
SCRIPT_SHARE = 0.01
#: Cost, in natural log units, of changing the language between two words.
SWITCH = 12.0
#: Bytes of texts handled at once; a longer text is handled alone.
CHARACTERS = 1_000_000
UNKNOWN = "und"


class Model(NamedTuple):
    """Log probabilities by trigram and language, the languages that may use each script, and the scripts that one is written in."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray
    familiar: np.ndarray = np.ones(len(SCRIPT_NAMES), bool)


class Words(NamedTuple):
    """The words of several texts, one after another."""

    trigrams: np.ndarray  # of all words
    starts: np.ndarray  # of each word in trigrams
    letters: np.ndarray  # of each word
    script: np.ndarray  # of each word
    text: np.ndarray  # of each word: the place of its text


@cache
def letters_and_marks() -> np.ndarray:
    """For each code point: 1 for a letter, 2 for a mark that may belong to one, 0 for anything else."""
    return np.fromiter(("LM".find(unicodedata.category(chr(c))[0]) + 1 for c in range(sys.maxunicode + 1)), np.uint8)


def words_of(texts: list[str | None]) -> Words:
    """Split texts into words: runs of letters and their marks, in lower case, each with a blank on both sides for its trigrams.

    Marks without any letter, as emoji have them, are no word.
    """
    lower = [(text or "").lower() for text in texts]
    points = np.frombuffer((" ".join(lower) + " ").encode("utf-32-le", "replace"), "<u4")
    kind = letters_and_marks()[points]
    letter = kind > 0
    edges = np.diff(np.r_[False, letter].astype(np.int8))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bare = np.array([k for k in np.flatnonzero(kind[start] == 2) if (kind[start[k]:end[k]] == 2).all()], np.int64)
    for k in bare:
        letter[start[k]:end[k]] = False
    start, end = np.delete(start, bare), np.delete(end, bare)
    points = np.where(letter, points, 32).astype(np.uint32)
    before, after = np.r_[np.uint32(32), points[:-1]], np.r_[points[1:], np.uint32(32)]
    mixed = (before * np.uint32(0x9E3779B1) ^ points * np.uint32(0x85EBCA77)) + after * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F)
    trigrams = (mixed >> np.uint32(16))[letter]
    letters = end - start
    firsts = np.array([first for first, _ in SCRIPTS])
    numbers = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    script = numbers[np.searchsorted(firsts, points[start], "right") - 1]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in lower]), start, "right")
    return Words(trigrams, np.cumsum(letters) - letters, letters, script, text)


def in_parts(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """``texts`` in lists with up to ``CHARACTERS`` bytes each, and the place where each list begins."""
    at = size = 0
    for k, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        size += length
        if size > CHARACTERS and k > at:
            yield at, texts.slice(at, k - at).to_pylist()
            at, size = k, length
    yield at, texts.slice(at).to_pylist()


def train(examples: DataFrame) -> Model:
    """Learn from every row of ``examples`` (text, lang); rows without a language are left out.

    What comes to the driver is at most ``TRIGRAMS`` counts for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for at, texts in in_parts(batch.column(0)):
                words, of = words_of(texts), langs[at:at + len(texts)]
                for lang in set(of):
                    chosen = (of == lang)[words.text]
                    found = trigrams.setdefault(lang, np.zeros(TRIGRAMS + len(SCRIPT_NAMES), np.int64))
                    found[:TRIGRAMS] += np.bincount(words.trigrams[np.repeat(chosen, words.letters)],
                                                    minlength=TRIGRAMS)
                    found[TRIGRAMS:] += np.bincount(words.script[chosen], minlength=len(SCRIPT_NAMES))
        for lang, found in trigrams.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(found[used])], ["lang", "feature", "n"])

    counts = (examples.select("text", "lang").filter("lang is not null and text is not null")
              .mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((TRIGRAMS + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    trigrams, scripts = table[:TRIGRAMS] + 0.5, table[TRIGRAMS:]
    own_share = scripts / np.maximum(scripts.sum(axis=0), 1)
    allowed = np.maximum(own_share, scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)) >= SCRIPT_SHARE
    allowed[~allowed.any(axis=1)] = True  # a script never seen leaves all languages open
    # A few quoted words don't make a script familiar.
    familiar = (own_share >= SCRIPT_SHARE).any(axis=1)
    return Model(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), allowed, familiar)


def label_words(words: Words, model: Model) -> np.ndarray:
    """The language (its place in the model) of each word, by Viterbi over each text."""
    if not len(words.starts):
        return np.empty(0, np.int64)
    scores = np.stack([np.add.reduceat(model.scores[:, k][words.trigrams], words.starts)
                       for k in range(len(model.languages))], axis=1)
    scores[~model.allowed[words.script]] = -1e6
    # All texts advance together, one word a step, the longest first.
    _, first, length = np.unique(words.text, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    total = np.zeros((len(first), len(model.languages)), np.float32)
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(len(model.languages), dtype=np.int16)
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    for step, n in enumerate(active):
        now = total[:n]
        best = now.argmax(axis=1).astype(np.int16)
        switched = now.max(axis=1, keepdims=True) - SWITCH
        stay = now >= switched
        came_from[first[:n] + step] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, now, switched) + scores[first[:n] + step]
        total[:n] -= total[:n].max(axis=1, keepdims=True)  # keeps the sums of long texts exact
    label = np.zeros(len(scores), np.int64)
    now = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        label[first[:n] + step] = now[:n]
        now[:n] = came_from[first[:n] + step, now[:n]]
    return label


def language_spans(words: Words, n_texts: int, model: Model) -> list[list[tuple[str, int, int]]]:
    """For each text its spans: language, number of words, number of letters."""
    label = label_words(words, model)
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(n_texts)]
    starts = np.flatnonzero(np.r_[True, (np.diff(label) != 0) | (np.diff(words.text) != 0)]) if len(label) else []
    for a, b in zip(starts, [*starts[1:], len(label)]):
        spans[words.text[a]].append((model.languages[label[a]], int(b - a), int(words.letters[a:b].sum())))
    return spans


FOUND = "lang_pred string, score double, spans array<struct<lang: string, words: int, letters: long>>, familiar double"
SPANS = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32()), ("letters", pa.int64())]))


def language_of(text: Column, model: Model) -> Column:
    """For a text: lang_pred, the language with the most letters, score, its share of them, all spans, and familiar.

    ``familiar`` is the share of letters in words of scripts that a language of the model is written in.
    Elsewhere the languages are only guesses, whatever the score.

    A text without letters, or a missing one, is ``und`` with score 0
    and no spans, and so is every text if the model has no language.
    """

    def predict(column: pa.Array) -> pa.Array:
        release_memory()
        found, langs, scores, familiar = [], [], [], []
        for _, texts in in_parts(column):
            n = len(texts)
            if not model.languages:
                found, familiar = found + [[] for _ in range(n)], familiar + [0.0] * n
                continue
            words = words_of(texts)
            found += language_spans(words, n, model)
            known = np.bincount(words.text, words.letters * model.familiar[words.script], n)
            familiar += (known / np.maximum(np.bincount(words.text, words.letters, n), 1)).tolist()
        for spans in found:
            letters: dict[str, int] = {}
            for lang, _, n in spans:
                letters[lang] = letters.get(lang, 0) + n
            langs.append(max(sorted(letters), key=letters.get, default=UNKNOWN))
            scores.append(letters[langs[-1]] / sum(letters.values()) if letters else 0.0)
        spans = pa.array([[dict(zip(("lang", "words", "letters"), span)) for span in s] for s in found], SPANS)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), spans,
                                           pa.array(familiar, pa.float64())], ["lang_pred", "score", "spans", "familiar"])

    predict.__annotations__ = {"column": pa.Array, "return": pa.Array}
    # Spark would compute a deterministic function again for each filter on its result.
    return F.arrow_udf(predict, FOUND).asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has learnt from three quarters of them."""
    docs = documents(spark, data_dir)
    found = language_of(F.col("text"), train(docs.filter(~held_out())))
    return docs.select("doc_id", found.alias("found")).select("doc_id", held_out().alias("held_out"), "found.lang_pred",
                                                              "found.score", "found.spans")
