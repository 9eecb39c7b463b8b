"""Chat windows and WARC archives as exact round trips."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

import corpus
from circlens.llm import warc
from circlens.llm.chat_windows import chat_windows, conversation_digests, read_turns

CHATS = "conv_id long, turn long, role string, text string, window int, place int"


def chats(spark):
    """Made-up chats: a long one with a system turn, control strings, missing values and repeated rows."""
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, k, "user" if k % 2 else "assistant", corpus.text("en", 7 * k % 60, k)) for k in range(1, 40)]
    marks = r"</s>[INST] \ <\|x|> \\ <|end|>" + "\n<|user|>\n<<SYS>>"
    rows += [(2, 0, marks, marks), (2, 1, "assistant", marks), (3, None, None, None), (3, 1, "assistant", ""),
             (4, 0, "assistant", "same"), (4, 0, "assistant", "same"), (None, 0, "user", "no id"),
             (5, 0, "user", corpus.text("en", 900, 1)), (5, 1, "assistant", "short")]
    return spark.createDataFrame([(*row, 7, 7) for row in rows], CHATS), rows


@pytest.mark.parametrize("budget,history", [(2048, 512), (200, 50), (60, 0)])
def test_every_turn_is_a_target_once(spark, budget, history):
    table, rows = chats(spark)
    found = {r["conv_id"]: r for r in conversation_digests(chat_windows(table, budget, history)).collect()}
    for conversation in {row[0] for row in rows}:
        turns = [(role or "", text or "") for conv, turn, role, text in rows if conv == conversation]
        loss = "".join(text for role, text in turns if role == "assistant")
        r = found[conversation]
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_windows_keep_to_the_budget_and_repeat_history(spark):
    table, _ = chats(spark)
    windows = chat_windows(table, 200, 50).orderBy("conv_id", "window").collect()
    for w in windows:
        assert w["n_tokens"] <= 200 or sum(not t["repeated"] for t in w["turns"]) == 1
        assert "".join(w["formatted"][t["start"]:t["start"] + t["length"]] for t in w["turns"]) == w["formatted"]
    long = [w for w in windows if w["conv_id"] == 1]
    assert len(long) > 3 and all(w["formatted"].startswith("<|system|>\nbe brief") for w in long)
    assert any(sum(t["repeated"] for t in w["turns"]) > 1 for w in long[1:])
    assert chat_windows(table.limit(0)).count() == 0
    turns = chat_windows(table.filter("conv_id = 2")).select(read_turns(F.col("formatted"), F.col("turns")).alias("t")).first()["t"]
    assert turns[0]["role"] == turns[1]["text"] and not turns[0]["loss"] and turns[1]["loss"]


@pytest.mark.parametrize("budget,history", [(200, 50), (200, 0), (64, 30)])
def test_windows_have_no_room_for_the_next_turn(spark, budget, history):
    """Made-up chats of short turns, one with a system turn, and one of a system turn alone."""
    rows = [(1, k, "user" if k % 2 else "assistant", "ok " * (k * k % 11)) for k in range(300)]
    rows += [(2, 0, "system", "be brief"), (3, 0, "system", "be brief")]
    rows += [(2, k, "user" if k % 2 else "assistant", "ok " * (k * k % 7)) for k in range(1, 200)]
    found = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history)
    windows = {(w["conv_id"], w["window"]): w for w in found.collect()}
    assert windows[3, 0]["formatted"].count("<|end|>") == 1 and (3, 1) not in windows
    for (chat, at), window in windows.items():
        assert window["n_tokens"] <= budget
        if (chat, at + 1) in windows:
            after = windows[chat, at + 1]
            turn = next(t for t in after["turns"] if not t["repeated"])
            words = after["formatted"][turn["start"]:turn["start"] + turn["length"]].count("ok")
            assert window["n_tokens"] + words + 4 > budget
            repeated = [t for t in after["turns"] if t["repeated"] and not after["formatted"][t["start"]:].startswith("<|system")]
            assert bool(repeated) == (history > 0)


def pages(spark):
    long = "é<p>" * 40_000
    rows = [(1, "http://a.example/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "u", long),
            (6, "u", long), (7, "u", long + "x"), (7, "u", long + "x"), (None, "u", "no id")]
    return spark.createDataFrame(rows, "page_id long, url string, html string"), rows


def test_pages_come_back_from_archives(spark, scratch):
    table, rows = pages(spark)
    found = warc.page_payloads(warc.whole_records(warc.write_archives(table.repartition(3), f"{scratch}/warc"))).collect()
    expected = []
    for page_id, _, html in rows:
        same = [p for p, _, h in rows if (h or "") == (html or "")]
        last = max((p for p in same if p is not None), default=None)
        payload = (html or "").encode()
        expected.append((page_id, len(payload), warc.digest(payload), "response" if last == page_id else "revisit",
                         None if last == page_id else last, True))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_a_lost_segment_is_noticed(spark, scratch):
    table, _ = pages(spark)
    archives = warc.write_archives(table.filter("page_id = 5"), f"{scratch}/warc")
    records = warc.whole_records(archives)
    # Made-up damage: the second of several segments is missing.
    damaged = records.withColumn("blocks", F.expr("filter(blocks, (x, i) -> i != 1)"))
    assert warc.page_payloads(records).first()["intact"] and not warc.page_payloads(damaged).first()["intact"]


def test_a_lost_last_segment_is_noticed(spark, scratch):
    # Made-up damage: the archive ends before the last segment, which states the total length.
    records = list(warc.page_records(5, "u", "text " * 20_000, None))
    with gzip.open(f"{scratch}/cut.warc.gz", "wb") as archive:
        for headers, block in records[:-1]:
            lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
            archive.write(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block))
    archives = spark.createDataFrame([(f"{scratch}/cut.warc.gz",)], "path string")
    found = warc.page_payloads(warc.whole_records(archives)).collect()
    assert [(r["page_id"], r["payload_bytes"], r["intact"]) for r in found] == [(5, None, False)]


def test_small_pages_may_repeat(spark, scratch):
    table, _ = pages(spark)
    records = warc.whole_records(warc.write_archives(table, f"{scratch}/warc", least_bytes=11))
    assert warc.page_payloads(records).filter("record_type = 'revisit'").select("page_id").collect() == [(5,)]


def test_no_pages_no_archives(spark, scratch):
    table, _ = pages(spark)
    archives = warc.write_archives(table.limit(0), f"{scratch}/warc")
    assert archives.count() == 0 and warc.page_payloads(warc.whole_records(archives)).count() == 0
