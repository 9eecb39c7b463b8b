"""Benchmark texts inside training documents, found with suffix arrays over the documents.

A model that has read a test can't be judged by it, so documents with passages of
a benchmark must go.  Each task joins its documents into shards and orders
everything that begins at a word of a shard.  Every suffix of every test is then looked
up by binary search, word after word, which gives all places where the test is
quoted and how far each quotation goes.  The tests come in blocks of bounded size;
documents are never shuffled.

A quotation has only words that the tests have.  Words of a shard that lie outside long enough stretches
of such words are therefore left out before anything is sorted.
"""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm.storage import documents
from circlens.llm.suffixes import END, in_batches, suffix_array

#: Words that a quotation has at least; a shorter test must be quoted as a whole.
WINDOW = 10
#: Characters of tests that are sent to the tasks together.
TEST_CHARACTERS = 4_000_000
#: Bytes of documents in a shard; a longer document is a shard of its own.
SHARD_BYTES = 4_000_000
# Words are made of ASCII letters and digits and of everything beyond ASCII.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


class Tests(NamedTuple):
    """A block of tests, their words numbered from 1 and laid one after another."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray  # of each test in words
    lengths: np.ndarray  # of each test, none of them 0
    items: np.ndarray  # the test's place among ids
    ids: list[int | None]
    window: int


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, with A-Z as a-z, and an ``END`` after each text."""
    return b" ".join([part for text in texts for part in (text.lower().translate(WORD_BYTES), END)]).split()


def tests_of(ids: list[int | None], texts: list[str | None], window: int) -> Tests:
    """Number the words of a block of tests; those without words are left out."""
    words = words_of([(text or "").encode() for text in texts])
    vocabulary: dict[bytes, int] = {END: 0}
    numbers = np.fromiter((vocabulary.setdefault(word, len(vocabulary)) for word in words), np.int32, len(words))
    ends = np.flatnonzero(numbers == 0)
    starts = np.r_[0, ends + 1][:-1]
    some = np.flatnonzero(ends > starts)
    vocabulary[END] = -1
    names = sorted(set(ids), key=lambda item: (item is None, item))
    places = {item: k for k, item in enumerate(names)}
    return Tests(vocabulary, numbers, starts[some], (ends - starts)[some],
                 np.array([places[ids[k]] for k in some], np.int64), names, window)


def first_from(order: np.ndarray, words: np.ndarray, depth: int, least: np.ndarray, low: np.ndarray, high: np.ndarray
               ) -> np.ndarray:
    """In each range of ``order``, the first suffix whose word at ``depth`` is ``least`` or above."""
    while (unsettled := low < high).any():
        middle = (low + high) >> 1
        word = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
        below = unsettled & (word < least)
        low, high = np.where(below, middle + 1, low), np.where(unsettled & ~below, middle, high)
    return low


def lookup(order: np.ndarray, words: np.ndarray, tests: np.ndarray, at: np.ndarray, width: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of ``tests`` at ``at``: the range of ``order`` whose suffixes begin with its first ``width`` words.

    All suffixes are searched at once; each word narrows the ranges, and suffixes that aren't found drop out.
    """
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    active = np.arange(len(at))
    for depth in range(int(width.max(initial=0))):
        active = active[(depth < width[active]) & (low[active] < high[active])]
        word, a, b = tests[at[active] + depth], low[active], high[active]
        low[active] = first_from(order, words, depth, word, a, b)
        high[active] = first_from(order, words, depth, word + 1, a, b)
    return low, high


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def quotations(words: np.ndarray, tests: Tests) -> tuple[np.ndarray, ...]:
    """Everything that a shard quotes from ``tests``, in full length.

    Returns the place in ``words``, the number of words, the test's place among ids and the place in the test.
    ``words`` has the numbers of the tests' words, 0 for any other word and -1 after each document.
    """
    width = np.minimum(tests.lengths, tests.window)
    least = int(width.min(initial=tests.window))
    # Stretches of known words that are long enough, each with the word that ends it.
    known = np.r_[0, np.cumsum(words > 0)]
    begins = np.flatnonzero(known[least:] - known[:-least] == least) if len(words) >= least else np.empty(0, np.int64)
    edges = np.zeros(len(words) + 2, np.int32)
    np.add.at(edges, begins, 1)
    np.add.at(edges, np.minimum(begins + least + 1, len(words)), -1)
    kept = np.flatnonzero(np.cumsum(edges[:len(words)]))
    if not len(kept):
        return (np.empty(0, np.int64),) * 4
    stretches = np.maximum(words[kept], 0)
    order, _ = suffix_array(stretches, int(width.max()))
    # Every suffix of a test that still has a whole window.
    counts = tests.lengths - width + 1
    test = np.repeat(np.arange(len(counts)), counts)
    at = spread(tests.starts, counts)
    low, high = lookup(order, stretches, tests.words, at, width[test])
    found = np.repeat(np.arange(len(at)), high - low)
    place = kept[order[spread(low, high - low)]]
    # Windows that follow each other in the document and in the test are one quotation.
    test, inside = test[found], at[found] - tests.starts[test[found]]
    sorting = np.lexsort((place, place - inside, test))
    test, inside, place = test[sorting], inside[sorting], place[sorting]
    first = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (np.diff(inside) != 1) | (np.diff(test) != 0)][:len(place)])
    length = np.diff(np.r_[first, len(place)]) - 1 + width[test[first]]
    return place[first], length, tests.items[test[first]], inside[first]


QUOTED = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("item_start", pa.int64()),
                             ("words", pa.int64())]))
FOUND = ("n_words long, n_hit long, "
         "quotations array<struct<item_id: long, start: long, item_start: long, words: long>>")


def search(texts: list[bytes], blocks: list[Tests]) -> pa.StructArray:
    """One row for each text of a shard: n_words, n_hit (words in quotations) and the quotations, the longest first."""
    words = words_of(texts)
    hit = np.zeros(len(words) + 1, np.int64)
    found = []
    for tests in blocks:
        numbers = np.fromiter(map(tests.vocabulary.get, words, repeat(0)), np.int32, len(words))
        ends = np.flatnonzero(numbers == -1)
        place, length, item, inside = quotations(numbers, tests)
        np.add.at(hit, place, 1)
        np.add.at(hit, place + length, -1)
        found.append((place, length, np.array([tests.ids[k] for k in item], object), inside))
    if not blocks:
        ends = np.flatnonzero(np.fromiter((word == END for word in words), bool, len(words)))
    starts = np.r_[0, ends + 1][:-1]
    covered = np.r_[0, np.cumsum(np.cumsum(hit) > 0)]
    place, length, item, inside = (np.concatenate(parts) for parts in zip(*found)) if found else [np.empty(0, np.int64)] * 4
    text = np.searchsorted(ends, place)
    sorting = np.lexsort((inside, place, -length, text))
    place, length, item, inside, text = (column[sorting] for column in (place, length, item, inside, text))
    rows = pa.StructArray.from_arrays([pa.array(item, pa.int64()), pa.array(place - starts[text]), pa.array(inside),
                                       pa.array(length)], fields=list(QUOTED.value_type))
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays([pa.array(ends - starts), pa.array(covered[ends] - covered[starts]),
                                       pa.ListArray.from_arrays(offsets, rows)], ["n_words", "n_hit", "quotations"])


def item_blocks(benchmark: DataFrame, window: int = WINDOW) -> list[Broadcast]:
    """The tests of ``benchmark`` (item_id, text), sent to the tasks in blocks of about ``TEST_CHARACTERS``.

    The driver holds one block at a time.
    """
    tests = benchmark.select("item_id", "text").filter("text is not null").distinct()
    n_blocks = (tests.agg(F.sum(F.length("text"))).first()[0] or 0) // TEST_CHARACTERS + 1
    blocks = []
    for k in range(n_blocks):
        rows = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        block = tests_of(rows["item_id"].to_pylist(), rows["text"].to_pylist(), window)
        if len(block.starts):
            blocks.append(benchmark.sparkSession.sparkContext.broadcast(block))
    return blocks


def quoted_tests(text: Column, blocks: list[Broadcast]) -> Column:
    """For a text: n_words, n_hit (how many of them are in quotations of tests) and all quotations, the longest first.

    A quotation has the test's item_id, its first word in the text and in the test, and its number of words.  It can't be
    extended on either side.  A missing text has no words.
    """

    def found(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
        tests = [block.value for block in blocks]
        return pa.concat_arrays([search(shard, tests) for shard in in_batches(texts, SHARD_BYTES)] or [search([], [])])

    found.__annotations__ = {"column": pa.Array, "return": pa.Array}
    # Spark may compute a deterministic function once for each use of its result.
    return F.arrow_udf(found, FOUND).asNondeterministic()(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, quotations) for each row of ``docs`` (doc_id, text).

    ``benchmark`` has item_id (an integer) and text; repeated rows count once, and items without words never match.
    Rows of ``docs`` with equal or missing ids stay separate rows.
    """
    blocks = item_blocks(benchmark, window)
    return docs.select("doc_id", quoted_tests(F.col("text"), blocks).alias("found")).select("doc_id", "found.*")


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that quote no test, with all their columns."""
    return docs.filter(quoted_tests(docs["text"], item_blocks(benchmark, window))["n_hit"] == 0)


def benchmark_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words stand in quotations of the benchmark, and of which items."""
    found = benchmark_matches(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("quotations", lambda quoted: quoted["item_id"].cast("string"))))
    return (found.withColumn("items", items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                    F.coalesce(F.get("quotations", F.lit(0))["words"], F.lit(0)).alias("longest_quotation")))
