"""Near duplicates by SimHash, found with an index in Gray order.

A fingerprint has one bit for each bit position that is set in over half of a
text's shingle hashes, so similar texts differ in few bits.  Fingerprints that
differ in at most ``d`` bits agree in one of ``d + 1`` parts, and what remains of
them agrees in one of ``d + 1`` parts again; every fingerprint is sent to the
groups of its parts, and a link can't be missed.

A group is searched through a tree.  Its fingerprints are sorted by their rank
in the Gray code, where neighbours share most bits.  A node holds the bits that
everything below it shares and its parent doesn't hold yet, so a search adds up
differences on its way down and drops a whole branch once there are too many.

Equal fingerprints are searched once.  A fingerprint has no more than 2,080
others within two bits, so the links can't outgrow the texts, and each group
hands on only one link for each member that isn't the first of its links' component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm.components import components
from circlens.llm.storage import documents, written

SEED = 42
#: Children of a node.
FAN = 8
#: Rows searched together; only a larger group exceeds it.
ROWS = 200_000
#: Fingerprints that walk down a tree together.
WALKERS = 4096


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    A-Z count as a-z, words are what stands between ASCII white space, and
    repeated shingles count each time.  A shorter text is one shingle; one
    without words has the fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[:n - 1].tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED)
                          for a, b in zip(starts, (ends[-n:] - 1).tolist())), "<u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for each row of ``docs`` (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_parts(bits: list[int], parts: int) -> list[list[int]]:
    """``bits`` dealt into ``parts`` runs of nearly equal length."""
    cuts = [round(k * len(bits) / parts) for k in range(parts + 1)]
    return [bits[a:b] for a, b in zip(cuts, cuts[1:])]


def group_masks(max_bits: int) -> list[int]:
    """Masks such that two fingerprints within ``max_bits`` agree under at least one of them."""
    masks = []
    for part in bit_parts(list(range(64)), max_bits + 1):
        rest = [bit for bit in range(64) if bit not in part]
        masks += [sum(1 << bit for bit in part + again) for again in bit_parts(rest, max_bits + 1)]
    return masks


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in the reflected Gray code."""
    values = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        values ^= values >> np.uint64(shift)
    return values


class GrayIndex:
    """Search trees over groups of fingerprints, one tree a group, all walked together.

    ``groups`` must be sorted, and ``prints`` in Gray order within each group.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        # From the leaves up; a level has, for each node: shared bits, their mask, first child, group.
        every = np.full(len(prints), ~np.uint64(0))
        levels = [(prints, every, np.arange(len(prints)), groups)]
        while True:
            shared, mask, _, group = levels[-1]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(first) == len(group):
                break
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            starts = np.flatnonzero(place % FAN == 0)
            all_set, any_set = np.bitwise_and.reduceat(shared, starts), np.bitwise_or.reduceat(shared, starts)
            mask = np.bitwise_and.reduceat(mask, starts) & ~(all_set ^ any_set)
            levels.append((all_set & mask, mask, starts, group[starts]))
        self.levels = levels[::-1]
        top = self.levels[0][3]
        self.top_of = np.searchsorted(top, groups)

    def pairs(self, walkers: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (a, b), a among ``walkers`` and b after it, of fingerprints within ``max_bits``."""
        node, walker = self.top_of[walkers], walkers
        differences = np.zeros(len(walkers), np.uint8)
        above = np.zeros(len(self.levels[0][0]), np.uint64)
        for depth, (shared, mask, _, _) in enumerate(self.levels):
            # Bits that the parent has compared already are left out here.
            own = mask[node] & ~above[node]
            differences = differences + np.bitwise_count((self.prints[walker] ^ shared[node]) & own)
            near = differences <= max_bits
            node, walker, differences = node[near], walker[near], differences[near]
            if depth + 1 < len(self.levels):
                starts = np.r_[self.levels[depth][2], len(self.levels[depth + 1][0])]
                children = starts[node + 1] - starts[node]
                above = np.repeat(mask, np.diff(starts))
                offset = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
                node = np.repeat(starts[node], children) + offset
                walker, differences = np.repeat(walker, children), np.repeat(differences, children)
        later = node > walker
        return walker[later], node[later]


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (the first member of each one's component) after linking ``a`` with ``b``."""
    while True:
        of_a, of_b = label[a], label[b]
        apart = of_a != of_b
        if not apart.any():
            return label
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(label, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (label[label] != label).any():
            label = label[label]


def group_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For fingerprints in groups: each one that has links within its group, and the first of its component there."""
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    same = groups[1:] == groups[:-1]
    partnered = np.r_[same, False] | np.r_[False, same]
    groups, prints = groups[partnered], prints[partnered]
    label = np.arange(len(prints))
    if len(prints):
        index = GrayIndex(groups, prints)
        for at in range(0, len(prints), WALKERS):
            label = joined(label, *index.pairs(np.arange(at, min(at + WALKERS, len(prints))), max_bits))
    linked = label != np.arange(len(label))
    return prints[linked], prints[label[linked]]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints of ``distinct`` within ``max_bits`` of each other."""
    masks = group_masks(max_bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(upto: int) -> pa.RecordBatch:
            nodes, others = group_links(groups[:upto], prints[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(others.view(np.int64))],
                                              ["node", "other"])

        for batch in batches:
            groups = np.r_[groups, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole > ROWS:
                yield found(whole)
                groups, prints = groups[whole:], prints[whole:]
        yield found(len(groups))

    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))))
                     for k, mask in enumerate(masks)])
    return (distinct.select(F.explode(keys).alias("group"), "fingerprint")
            .repartition("group").sortWithinPartitions("group").mapInArrow(search, "node long, other long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits, the row's own included; it is null only if
    no row in reach has a doc_id.  Missing and empty texts are alike.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct")
    rooted = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = rooted.join(distinct, "fingerprint").groupBy("root").agg(F.min("first_doc").alias("component_id"))
    linked = rooted.join(named, "root").select("fingerprint", "component_id")
    # Written, so that Spark can split the rows of a common fingerprint in the last join.
    classes = written(distinct.join(linked, "fingerprint", "left")
                      .select("fingerprint", F.coalesce("component_id", "first_doc").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Exactly one row of ``docs`` (doc_id, text and any columns with a hash) for each group of near duplicates.

    It is the row with the smallest doc_id; rows without one come last. Among rows that share it, a
    hash of the row decides, so the choice doesn't depend on their order or partitions.
    """
    hashed = F.arrow_udf(lambda texts: pa.array([simhash(text.as_py(), shingle) for text in texts], pa.int64()), "long")
    # Once written, a row keeps its number, which tells equal rows apart.
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64(*docs.columns).alias("hash"),
                     F.monotonically_increasing_id().alias("row"))
    rows = written(docs.select(F.struct(*docs.columns).alias("document"), hashed("text").alias("fingerprint"),
                               place.alias("place")), "fingerprinted")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("place").alias("place")), "distinct")
    rooted = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    kept = (distinct.join(rooted, "fingerprint", "left").groupBy(F.coalesce("root", "fingerprint"))
            .agg(F.min("place").alias("place")).select("place.row"))
    # Written, so that Spark knows its size and needn't shuffle the texts if few rows go.
    gone = written(rows.select("place.row").join(kept, "row", "left_anti"), "gone")
    return rows.join(gone, F.col("place.row") == F.col("row"), "left_anti").select("document.*")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprints in hexadecimal and the groups of near duplicates."""
    found = near_duplicates(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
