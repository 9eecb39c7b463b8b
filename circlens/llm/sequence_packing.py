"""Packing documents into as few training sequences as possible.

Documents become token ids with an end id; only those longer than a sequence
are cut.  Which pieces share a sequence depends on their lengths alone, so the
plan is made from the number of pieces of each length: a table of at most
``capacity`` rows, however many documents there are.  Pieces then take their
places by their rank among those of equal length.

The plan comes from bin completion.  A branch takes the longest piece left and
tries some fillings of the space beside it, leaving out those that another
filling dominates (it holds the same pieces with one of them longer, or more of
them).  A branch that has already wasted as much as the best plan so far is
cut.  The first plan, which later ones must beat, is a best fit; the search ends
when no plan can beat it or after ``MAX_NODES`` branches.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.llm.encoding import encoder
from circlens.llm.packed_ids import bits_for, pack, unpack
from circlens.llm.storage import documents, release_memory, written

CAPACITY = 4096
#: Branches that the search may open; the plan so far is used after them.
MAX_NODES = 20_000
#: Fillings tried for one longest piece.
MAX_FILLINGS = 8
#: Pieces beside the longest one that are chosen by search, among ``MAX_FILLINGS`` lengths each; a best fit adds the rest.
FILL_DEPTH = 3
#: Parts into which the pieces of one length are dealt for ranking.
SALTS = 64
TEXTS = 256
PIECES = "doc_id long, piece int, start long, length long, packed binary, bits int"

Filling = tuple[int, ...]


class Lengths:
    """How many pieces of each length are left, and which lengths there are."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.present = sorted(self.counts)

    def take(self, pieces: Filling, times: int) -> None:
        for length in pieces:
            self.counts[length] -= times
            if not self.counts[length]:
                del self.counts[length]
                self.present.remove(length)

    def put(self, pieces: Filling, times: int) -> None:
        for length in pieces:
            if length not in self.counts:
                self.counts[length] = 0
                self.present.insert(bisect_right(self.present, length), length)
            self.counts[length] += times

    def fits(self, space: int, used: Filling = ()) -> int:
        """The longest piece left that fits ``space`` when ``used`` are taken, or 0."""
        at = bisect_right(self.present, space) - 1
        while at >= 0 and self.counts[self.present[at]] <= used.count(self.present[at]):
            at -= 1
        return self.present[at] if at >= 0 else 0


def best_fit(left: Lengths, space: int, used: Filling) -> Filling:
    """Fill ``space`` with the longest piece that fits, again and again."""
    while length := left.fits(space, used):
        used, space = (*used, length), space - length
    return used


def fillings(left: Lengths, longest: int, capacity: int) -> list[Filling]:
    """Undominated fillings around the longest piece, the fullest first.

    Each begins with the longest piece.  Beside it, up to ``FILL_DEPTH`` pieces are chosen by
    search, the last of them always the longest that fits (a shorter one would
    be dominated), and a best fit fills what remains.
    """
    found: dict[Filling, int] = {}

    def extend(used: Filling, space: int, depth: int) -> None:
        length = left.fits(min(space, used[-1]), used)
        for _ in range(1 if depth == 1 else MAX_FILLINGS):
            if not length or len(found) >= 4 * MAX_FILLINGS:
                break
            if depth == 1 or length == space:
                whole = best_fit(left, space - length, (*used, length))
                found[tuple(sorted(whole, reverse=True))] = capacity - sum(whole)
                if sum(whole) == capacity:
                    break
            else:
                extend((*used, length), space - length, depth - 1)
            length = left.fits(length - 1, used)

    first = best_fit(left, capacity - longest, (longest,))
    found[first] = capacity - sum(first)
    if found[first]:
        for depth in range(1, FILL_DEPTH + 1):
            extend((longest,), capacity - longest, depth)
    ranked = sorted(found, key=lambda pieces: (found[pieces], len(pieces), [-x for x in pieces]))
    return ranked[:MAX_FILLINGS]


def repeats(left: Lengths, pieces: Filling) -> int:
    """How often a filling can be used with the pieces left."""
    return min(left.counts[length] // pieces.count(length) for length in set(pieces))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Filling, int]]:
    """Fillings, and how many sequences get each, for ``counts`` pieces of each length.

    Every piece is used exactly once and no filling exceeds ``capacity``.
    """
    if any(not 0 < length <= capacity for length, n in counts.items() if n):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    left = Lengths(counts)
    tokens = sum(length * n for length, n in left.counts.items())
    least = -(-tokens // capacity)
    best: list[tuple[Filling, int]] = []
    best_n = float("inf")
    plan: list[tuple[Filling, int]] = []
    nodes, n, wasted = 0, 0, 0
    # Depth first: each level holds the fillings still to try for its longest piece; all
    # levels but a new one have one filling in the plan.
    levels = [iter(fillings(left, left.present[-1], capacity))] if left.present else []
    while levels:
        if len(plan) == len(levels):
            pieces, times = plan.pop()
            left.put(pieces, times)
            n, wasted = n - times, wasted - (capacity - sum(pieces)) * times
        if best and nodes >= MAX_NODES:
            break
        pieces = next(levels[-1], None)
        if pieces is None:
            levels.pop()
            continue
        nodes += 1
        times = repeats(left, pieces)
        waste = (capacity - sum(pieces)) * times
        # More waste than this needs as many sequences as the best plan has.
        if wasted + waste > (best_n - 1) * capacity - tokens:
            continue
        left.take(pieces, times)
        plan.append((pieces, times))
        n, wasted = n + times, wasted + waste
        if left.present:
            levels.append(iter(fillings(left, left.present[-1], capacity)))
        elif n < best_n:
            best, best_n = list(plan), n
            if n == least:
                break
    return best


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, keeps_space: bool = False,
                  capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document (doc_id, text): doc_id, piece, start, length and its ids, packed in ``bits`` bits each.

    ``end_id`` ends every document, so a missing or empty text is one piece of
    one token.  Pieces are cut every ``capacity`` tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, keeps_space)
        bits = bits_for(max(words.tokenizer.get_vocab_size(), end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, rows = batch.slice(at, TEXTS), []
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist())):
                    ids = np.frombuffer(ids + end, "<u4")
                    rows += [(doc_id, start // capacity, start, min(capacity, len(ids) - start),
                              pack(ids[start:start + capacity], bits), bits) for start in range(0, len(ids), capacity)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32()))],
                    ["doc_id", "piece", "start", "length", "packed", "bits"])
            part = batch = None
            release_memory()

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The places of ``pieces``: doc_id, piece, start, length, ids, sequence_id and offset.

    ``ids`` are little-endian unsigned 32-bit integers.  ``pieces`` is read several times, so it should be a
    written table.  Places in a sequence are gapless from 0.  Rows of equal
    length are alike to the plan and take their places in the order of a hash
    of doc_id and piece.  An empty table stays empty.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy("length", "salt").count()
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # For each length, intervals of ranks: those from `first` on go to the sequences from
    # `sequence` on, `per` in each, at `offset` and after.
    intervals: list[tuple[int, int, int, int, int]] = []
    taken = dict.fromkeys(by_length, 0)
    sequence = 0
    for filling, times in plan_sequences(by_length, capacity):
        offset = 0
        for length in dict.fromkeys(filling):
            per = filling.count(length)
            intervals.append((length, taken[length], sequence, per, offset))
            taken[length] += per * times
            offset += per * length
        sequence += times
    table = np.array(sorted(intervals), np.int64).reshape(-1, 5)
    length_at = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            length = batch.column("length").to_numpy()
            at = np.empty(len(rank), np.int64)
            for value in np.unique(length):
                rows = length == value
                low, high = length_at[value], length_at[value + 1]
                at[rows] = low + np.searchsorted(table[low:high, 1], rank[rows], "right") - 1
            _, first, sequences, per, offsets = table[at].T
            ids = [unpack(packed.as_buffer(), bits, n).tobytes() for packed, bits, n in
                   zip(batch.column("packed"), batch.column("bits").to_pylist(), length)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "piece", "start", "length")), pa.array(ids, pa.binary()),
                 pa.array(sequences + (rank - first) // per), pa.array(offsets + (rank - first) % per * length)],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
            del batch, ids
            release_memory()

    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "salt", F.coalesce(before, F.lit(0)).alias("before"))
    in_salt = Window.partitionBy("length", "salt").orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece")
    ranked = (salted.join(starts, ["length", "salt"])
              .select(*pieces.columns, "salt", (F.col("before") + F.row_number().over(in_salt) - 1).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its ids and its place in a sequence.

    Rows that share a doc_id are packed each for itself.
    """
    return pack_pieces(written(encode_pieces(docs, tokenizer, end_id), "pieces"))


def packed_sequences_query(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens of the lower-case vocabulary, with checksums of their ids."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, data_dir), tokenizer, end_id=1).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
