"""Stretches of a text that repeat themselves, word for word, and the text with each of them said once.

A run is a stretch where every word equals the one ``period`` words on.  Runs are
found by asking where dyadic blocks of the text occur again close by:

* a suffix array over the words has all occurrences of a block side by side;
* a wavelet matrix over the suffix array's places finds, among those, the ones in a dyadic
  window, and the nearest of them: each bit of a place halves the window;
* occurrences of a block that overlap form a progression, so the distance to the nearest one is the only
  candidate for a period there.

A candidate is then extended on both sides as far as its period holds, in dyadic steps that compare
ranks instead of words.  A block of ``2**k`` words serves periods from half its length up to, not including, its length.
Every run of at least four periods holds such a block with another occurrence one period on or back.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlens.llm.suffixes import END, in_batches, suffix_array

#: A run has this many periods and words at least.  Fewer periods could hide between blocks.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Bytes of texts that are searched together; a longer text is searched alone.
BATCH_BYTES = 2_000_000


class WaveletMatrix:
    """The numbers 0 to n - 1 in a given order, searchable by place and by size at once.

    There is a row for each bit, highest first.  A row keeps the order of the row above, but has all numbers
    without that row's bit before those with it, so a range of one row is two ranges of the next.
    """

    def __init__(self, order: np.ndarray):
        self.bits = max(1, int(len(order) - 1).bit_length())
        self.zeros = []  # for each row, how many numbers before a place lack the bit
        row = order
        for bit in reversed(range(self.bits)):
            lacking = (row >> bit & 1) == 0
            self.zeros.append(np.r_[0, np.cumsum(lacking)].astype(np.int32))
            row = np.concatenate([row[lacking], row[~lacking]])

    def _below(self, depth: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = self.zeros[depth]
        a, b = zeros[low], zeros[high]
        return np.where(ones, zeros[-1] + low - a, a), np.where(ones, zeros[-1] + high - b, b)

    def window(self, low: np.ndarray, high: np.ndarray, number: np.ndarray, k: int, least: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Narrow ranges to the numbers that agree with ``number`` above its last ``k`` bits.

        Returns the ranges that keep ``least`` numbers or more: which they are, and both ends in row ``bits - k``.
        """
        which = np.arange(len(low))
        for depth in range(self.bits - k):
            low, high = self._below(depth, low, high, number[which] >> (self.bits - 1 - depth) & 1 == 1)
            enough = high - low >= least
            which, low, high = which[enough], low[enough], high[enough]
        return which, low, high

    def smallest(self, low: np.ndarray, high: np.ndarray, k: int, skipped: np.ndarray) -> np.ndarray:
        """The last ``k`` bits of the smallest number of each range in row ``bits - k`` after ``skipped`` smaller ones."""
        value = np.zeros(len(low), np.int64)
        for depth in range(self.bits - k, self.bits):
            lacking = self.zeros[depth][high] - self.zeros[depth][low]
            ones = skipped >= lacking
            skipped = np.where(ones, skipped - lacking, skipped)
            low, high = self._below(depth, low, high, ones)
            value = value * 2 + ones
        return value


def candidates(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances: what begins at a place occurs again so many words on, and nowhere between."""
    matrix = WaveletMatrix(order)
    places, distances = [], []
    for k in range(1, len(ranks)):
        sizes = np.bincount(ranks[k], minlength=len(order))
        block = np.arange(0, len(order), 1 << k)
        low = ranks[k][block].astype(np.int64)
        high = low + sizes[low]
        repeated = high - low > 1
        block, low, high = block[repeated], low[repeated], high[repeated]
        # The next occurrence, if it begins inside the block: the second smallest place there, after the block's own.
        which, a, b = matrix.window(low, high, block, k, 2)
        places.append(block[which])
        distances.append(matrix.smallest(a, b, k, np.ones(len(a), np.int64)))
        # The previous occurrence, if it begins inside the block before.
        later = block > 0
        block, low, high = block[later], low[later], high[later]
        which, a, b = matrix.window(low, high, block - (1 << k), k, 1)
        before = block[which] - (1 << k) + matrix.smallest(a, b, k, b - a - 1)
        places.append(before)
        distances.append(block[which] - before)
    return (np.concatenate(places), np.concatenate(distances)) if places else (np.empty(0, np.int64),) * 2


def runs_in(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in ``words``, in this order.

    ``words`` has texts of at most ``longest`` words, each followed by a number that occurs nowhere else.
    """
    order, ranks = suffix_array(words, longest)
    start, period = candidates(order, ranks)
    end = start + period
    for k in reversed(range(len(ranks))):
        # Equal stretches after both places, then before them, lengthen the run.
        inside = np.flatnonzero(end < len(words))
        equal = inside[ranks[k][end[inside] - period[inside]] == ranks[k][end[inside]]]
        end[equal] += 1 << k
        inside = np.flatnonzero(start >= 1 << k)
        before = start[inside] - (1 << k)
        start[inside[ranks[k][before] == ranks[k][before + period[inside]]]] -= 1 << k
    enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack([start[enough], end[enough] - start[enough], period[enough]], axis=1), axis=0)
    start, length, period = found.T
    sorting = np.lexsort((period, start))
    return start[sorting], length[sorting], period[sorting]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def search(texts: list[bytes]) -> pa.StructArray:
    """For each text its runs, and its words without repetitions."""
    words = b" ".join([part for text in texts for part in (text, END)]).split()
    numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int32)
    ends = np.flatnonzero(numbers == numbers[-1]) if len(numbers) else np.empty(0, np.int64)
    numbers[ends] = len(numbers) + np.arange(len(ends))
    starts = np.r_[0, ends + 1][:-1]
    start, length, period = runs_in(numbers, int((ends - starts).max(initial=0)))
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped) == 0
    whole = np.add.reduceat(~kept, starts) == 0 if len(starts) else kept
    collapsed = [b" ".join(words[a:b] if all_kept else compress(words[a:b], kept[a:b].tolist()))
                 for a, b, all_kept in zip(starts.tolist(), ends.tolist(), whole.tolist())]
    text = np.searchsorted(ends, start)
    rows = pa.StructArray.from_arrays([pa.array(start - starts[text]), pa.array(length), pa.array(period)],
                                      fields=list(RUNS.value_type))
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def runs_of(text: Column) -> Column:
    """For a text: ``runs`` (start, length and period in words, by start, then period) and the text ``collapsed``.

    Words stand between ASCII white space.  ``period`` is the smallest one, and no run can be extended on either side.  In the
    collapsed text each run keeps its first period only, and one blank stands between words.
    A missing text is like an empty one.
    """

    def found(column: pa.Array) -> pa.Array:
        # Equal texts are searched once.
        texts = column.cast(pa.binary()).fill_null(b"").dictionary_encode()
        parts = [search(batch) for batch in in_batches(texts.dictionary.to_pylist(), BATCH_BYTES)]
        return pa.concat_arrays(parts or [search([])]).take(texts.indices)

    found.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(found, FOUND).asNondeterministic()(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs`` (doc_id, text); equal or missing ids stay separate rows."""
    return docs.select("doc_id", runs_of(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """One line for each row of ``found`` (doc_id, runs, collapsed): its strongest run, and digests of runs and text.

    The strongest run has the most periods, counted exactly; of equal ones the first, then the one with the shorter period.
    """
    strongest = F.expr("aggregate(runs, runs[0], (best, run) -> "
                       "if(run.length * best.period > best.length * run.period, run, best))")
    lines = F.transform("runs", lambda run: F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]))
    return found.withColumn("best", F.when(F.size("runs") > 0, strongest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
