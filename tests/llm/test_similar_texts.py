"""Near duplicates against all pairs, and piecewise hashes under edits."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus
from circlens.llm.near_duplicates import group_links, group_masks, near_duplicates, simhash, without_near_duplicates
from circlens.llm.piecewise_hash import fingerprint, likeness, with_fingerprints


def roots(n: int, links) -> list[int]:
    """The smallest member of each one's component."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_follows_its_definition():
    def slow(text):
        words = [w for w in re.split("[ \t-\r]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for text in [*corpus.ODD, "A b", "One two One two One two one", corpus.text("en", 90, 3)]:
        assert simhash(text) % (1 << 64) == slow(text)


def test_close_fingerprints_share_a_group():
    pick = random.Random(1)
    masks = group_masks(2)
    for _ in range(2000):
        change = sum(1 << bit for bit in pick.sample(range(64), 2))
        assert any(not change & mask for mask in masks)


def test_the_index_connects_what_all_pairs_connect():
    pick = random.Random(2)
    values = [pick.getrandbits(64) for _ in range(30)]
    for _ in range(600):  # drifting copies make long chains
        values.append(pick.choice(values) ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(0, 3))))
    values = np.unique(np.array(values, np.uint64))
    nodes, others = group_links(np.zeros(len(values), np.int64), values, 2)
    place = {int(v): k for k, v in enumerate(values)}
    found = roots(len(values), [(place[int(a)], place[int(b)]) for a, b in zip(nodes, others)])
    near = [(a, b) for a in range(len(values)) for b in range(a) if int(values[a] ^ values[b]).bit_count() <= 2]
    assert found == roots(len(values), near)


def test_near_duplicates_of_odd_and_repeated_rows(spark):
    base = corpus.text("en", 400, 4)
    texts = [*corpus.ODD, base, base.upper(), base + " end", base, corpus.text("de", 400, 5)]
    rows = {r["doc_id"]: r for r in near_duplicates(corpus.documents(spark, texts)).collect()}
    prints = [simhash(text) for text in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 2]
    assert [rows[k]["component_id"] for k in range(len(texts))] == roots(len(texts), near)
    assert [rows[k]["fingerprint"] for k in range(len(texts))] == prints
    kept = {r["doc_id"] for r in without_near_duplicates(corpus.documents(spark, texts)).collect()}
    assert kept == set(roots(len(texts), near))
    assert near_duplicates(corpus.documents(spark, [])).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    first, second, third = (corpus.text("en", 400, seed) for seed in (6, 7, 8))
    # Made-up deliveries: one came twice under the same ids, others have no ids, and an id is used for two texts.
    rows = [(1, first), (1, first), (2, first.upper()), (None, first), (None, second), (None, second), (1, third), (5, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        kept = without_near_duplicates(docs.repartition(parts))
        assert kept.columns == docs.columns
        assert Counter(map(tuple, kept.collect())) == Counter([(1, first), (None, second), (1, third)])


def test_piecewise_hashes_survive_edits(spark):
    texts = [corpus.text("en", n, n) for n in (40, 300, 5000)]
    cases = [(t, t[:len(t) // 2] + " inserted words " + t[len(t) // 2:]) for t in texts]
    cases += [(t, corpus.text("de", 300, 9)) for t in texts] + [(None, ""), ("x", "x"), ("", texts[0]), ("ab " * 3000, "ab " * 3000 + "c")]
    rows = with_fingerprints(spark.createDataFrame([(k, *c) for k, c in enumerate(cases)], "id int, a string, b string"),
                             {"print_a": "a", "print_b": "b"})
    near = [r["near"] for r in rows.withColumn("near", likeness(F.col("print_a"), F.col("print_b"))).orderBy("id").collect()]
    assert min(near[:3]) > 0.7 and max(near[3:6]) < 0.3 and near[6:9] == [1.0, 1.0, 0.0] and near[9] > 0.5
    assert fingerprint(None) == fingerprint("") and fingerprint("Text") == fingerprint("Text")
