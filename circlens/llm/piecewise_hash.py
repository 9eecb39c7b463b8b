"""Fingerprints of texts by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a piece ends, so an edit
moves only the boundaries near it.  Each piece gives one character of a
signature.  A fingerprint holds the block size (the mean length of a piece) and the
signatures for it and for twice of it: ``block:signature:signature``.  The block
size follows from the text's length alone.  Two fingerprints can be compared if
they share a block size, by the edit distance of those signatures.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Bytes that decide on a boundary.
CONTEXT = 7
LEAST_BLOCK = 4
#: Blocks in the longest piece.
LONGEST = 4
#: Characters of a signature; the last one stands for all that follows.
SIGNATURE = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

#: A text that repeats itself gives runs of one character, which say little; three of them stay.
REPEATS = re.compile(r"(.)\1{3,}")


def _signature(context: np.ndarray, block: int) -> str:
    """A character for each piece of a text, given its rolling hash."""
    ends = np.flatnonzero((context & np.uint32(block - 1)) == block - 1)
    # Text that repeats itself may never end a piece; it is cut after LONGEST blocks.
    edges = np.r_[-1, ends, len(context) - 1]
    cuts = np.diff(edges) // (LONGEST * block)
    place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1
    starts = np.unique(np.r_[0, ends + 1, np.repeat(edges[:-1], cuts) + place * (LONGEST * block) + 1])[:SIGNATURE]
    starts = starts[starts < len(context)]
    # A sum over a piece doesn't depend on where the piece stands in the text.
    sums = np.add.reduceat(context * (context >> np.uint32(15) | np.uint32(1)), starts, dtype=np.uint32)
    sums = (sums ^ sums >> np.uint32(16)) * np.uint32(0x7FEB352D)
    return REPEATS.sub(r"\1\1\1", ALPHABET[sums >> np.uint32(26)].tobytes().decode())


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; a missing text has that of an empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if not len(data):
        return f"{LEAST_BLOCK}::"
    context = data.copy()
    for back in range(1, min(CONTEXT, len(data))):
        context[back:] += data[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    context = (context ^ context >> np.uint32(16)) * np.uint32(0x45D9F3B)
    context ^= context >> np.uint32(16)
    block = LEAST_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    return f"{block}:{_signature(context, block)}:{_signature(context, 2 * block)}"


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with fingerprints in place of texts: ``columns`` names the text column for each new one."""
    kept = [name for name in rows.columns if name not in columns.values()]
    schema = StructType([rows.schema[name] for name in kept] + [StructField(name, StringType()) for name in columns])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [pa.array([fingerprint(text.as_py()) for text in batch.column(name)], pa.string())
                      for name in columns.values()]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + values, [*kept, *columns])

    return rows.mapInArrow(hashed, schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one is null.

    Equal ones have 1, those without a common block size 0.
    """
    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    block_a, short_a, long_a = (F.split_part(a, F.lit(":"), F.lit(k)) for k in (1, 2, 3))
    block_b, short_b, long_b = (F.split_part(b, F.lit(":"), F.lit(k)) for k in (1, 2, 3))
    return (F.when(a == b, 1.0)
            .when(block_a == block_b, F.greatest(alike(short_a, short_b), alike(long_a, long_b)))
            .when(block_a.cast("long") == 2 * block_b.cast("long"), alike(short_a, long_b))
            .when(2 * block_a.cast("long") == block_b.cast("long"), alike(long_a, short_b))
            .when(a.isNotNull() & b.isNotNull(), 0.0))
