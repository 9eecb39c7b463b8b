"""Token ids: word by word against whole texts, packed files and packed sequences as exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

import corpus
from circlens.llm.encoding import WordEncoder
from circlens.llm.packed_ids import ShardReader, pack, read_shards, unpack, write_shards
from circlens.llm.sequence_packing import pack_documents, plan_sequences

FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_words_give_the_ids_of_whole_texts(name):
    encoder = WordEncoder(tokenizer(name), FILES[name])
    pick = random.Random(5)
    signs = [" ", "\n", "a", "B", "é", ".", ",", "'s", "'", "1", "\t", "\xa0", "\x1c", "\0", "  ", "Σ", "ß", "́", "한", "<|endoftext|>"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 14))) for _ in range(5000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [x.ids for x in whole]


@given(st.integers(1, 32).flatmap(lambda bits: st.tuples(st.just(bits), st.lists(st.integers(0, 2 ** bits - 1)))))
def test_packed_ids_unpack(case):
    bits, ids = case
    data = pack(np.array(ids, "<u4"), bits)
    assert len(data) == -(-len(ids) * bits // 8)
    assert unpack(data, bits, len(ids)).tolist() == ids


def test_files_hold_every_document_in_order(spark, scratch):
    texts = [*corpus.ODD, corpus.text("en", 70_000, 1), "last"]
    docs = corpus.documents(spark, texts).union(spark.createDataFrame([(None, "no id", None, None, 5)], corpus.DOCUMENTS))
    path = tokenizer("byte_bpe_50k.json")
    shards = write_shards(docs.repartition(5), f"{scratch}/ids", path, end_id=0)
    encoder = WordEncoder(path, True)
    at, expected = 0, []
    for doc_id, text in [(None, "no id"), *enumerate(texts)]:
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, read_shards(shards).collect()), key=lambda row: row[1]) == expected
    path = max(shards.collect(), key=lambda row: row["n_ids"])["path"]
    shard = ShardReader(fs.LocalFileSystem().open_input_file(path))
    last = len(shard.doc_ids) - 1
    assert shard.ids(last)[-1] == 0 and len(shard.ids(last)) == shard.starts[-1] - shard.starts[-2]


def test_an_empty_table_has_no_files(spark, scratch):
    shards = write_shards(corpus.documents(spark, []), f"{scratch}/ids", tokenizer("byte_bpe_50k.json"), end_id=0)
    assert shards.count() == 0 and read_shards(shards).count() == 0


def fewest(lengths: list[int], capacity: int) -> int:
    """The fewest bins by trying every way to fill the bin of the first piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    ways = [c for k in range(len(rest) + 1) for c in combinations(range(len(rest)), k)
            if first + sum(rest[i] for i in c) <= capacity]
    return 1 + min(fewest([x for i, x in enumerate(rest) if i not in c], capacity) for c in ways)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 20), max_size=8))
def test_plans_use_each_piece_once_and_few_sequences(lengths):
    plan = plan_sequences(Counter(lengths), 20)
    assert Counter(x for pieces, times in plan for x in pieces * times) == Counter(lengths)
    assert all(sum(pieces) <= 20 for pieces, _ in plan)
    assert sum(times for _, times in plan) == fewest(lengths, 20)


def test_sequences_hold_every_piece_without_gaps(spark):
    texts = [*corpus.ODD, corpus.text("en", 9000, 2), *["same text again"] * 500, *(corpus.text("de", n, n) for n in range(1, 300))]
    rows = pack_documents(corpus.documents(spark, texts), tokenizer("word_bpe_49k.json"), end_id=1).collect()
    encoder = WordEncoder(tokenizer("word_bpe_49k.json"), False)
    documents: dict[int, bytes] = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        assert row["start"] == len(documents.get(row["doc_id"], b"")) // 4
        documents[row["doc_id"]] = documents.get(row["doc_id"], b"") + bytes(row["ids"])
    end = np.array([1], "<u4").tobytes()
    assert [documents[k] for k in range(len(texts))] == [ids + end for ids in encoder.encode(texts)]
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 4096 and len(ends) <= sum(ends.values()) // 4096 + 1
    assert pack_documents(corpus.documents(spark, []), tokenizer("word_bpe_49k.json"), end_id=1).count() == 0
