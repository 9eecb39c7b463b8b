"""Chats formatted for training, in windows that fit a token budget.

Prefix sums of tokens place every turn in a window, so windows end where turns
do.  Each window begins with the conversation's system turn, repeats the turns just before
it up to a limit, and then takes new turns until the next one has no room.  A
turn is a training target only in its own window; where it is repeated, the loss
mask leaves it out.

Template, for each turn: ``<|role|>``, a line break, the text, ``<|end|>`` and a line break.
A backslash inside control strings that occur in roles or texts keeps them apart from the
template's own (and other templates' marks from a tokenizer that knows them);
backslashes themselves are doubled, so both can be undone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlens.llm.storage import written

#: Tokens in one window.
BUDGET = 2048
#: Tokens of earlier turns that a window repeats at most.
HISTORY = 512
#: What counts as a token: a short run of letters or digits, or a single sign.
TOKEN = r"[\p{L}\p{M}]{1,4}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"
#: Tokens of the template in each turn.
FRAME = 4
#: Control strings of this and other widespread chat templates.
CONTROLS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
END = "<|end|>\n"


def escape(text: Column) -> Column:
    """``text`` with a backslash in each control string, after its first character."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROLS, doubled)


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    single = reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), CONTROLS[::-1], text)
    return F.replace(single, F.lit("\\\\"), F.lit("\\"))


def window_starts(turns: DataFrame, history: int) -> DataFrame:
    """A row (conv_id, place) where each second or later window begins, for ``turns`` (conv_id, place, room, own, before).

    ``own`` is a turn's number of tokens, ``before`` their sum over the turns before it, and ``room`` what a window has for them.
    Only these numbers are gathered for each conversation, not its texts.
    """
    # The turns from `recent` on are at most `history` tokens; a window repeats them if its first new turn leaves room.
    recent = F.min("before").over(Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history, 0))
    chats = turns.withColumn("recent", recent).groupBy("conv_id").agg(
        F.first("room").alias("room"), F.sort_array(F.collect_list(F.struct("place", "own", "before", "recent"))).alias("turns"))
    start = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).cast("long").alias("begins"),
                     F.col("room").alias("free"))

    def take(window: Column, turn: Column) -> Column:
        full = (turn["before"] > window["begins"]) & (turn["before"] + turn["own"] - window["begins"] > window["free"])
        repeated = turn["before"] - F.greatest(turn["recent"], window["begins"])
        free = F.col("room") - F.when(turn["own"] + repeated <= F.col("room"), repeated).otherwise(0)
        opened = F.struct(F.array_append(window["starts"], turn["place"]).alias("starts"), turn["before"].alias("begins"),
                          free.alias("free"))
        return F.when(full, opened).otherwise(window)

    return chats.select("conv_id", F.explode(F.aggregate("turns", start, take)["starts"]).alias("place"))


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of each conversation in ``conversations`` (conv_id, turn, role, text): conv_id, window
    (from 0), n_tokens, formatted, and turns.

    ``turns`` has, for each turn in ``formatted``: start and length in characters, ``repeated``
    (it stands in an earlier window too) and ``loss`` (its text is a training target,
    as each text of the role ``assistant`` is exactly once).

    A missing text or role is empty.  Turns with the same number, or none, stand in order of
    role and text, and rows without conv_id are one conversation.  A turn longer than the
    budget stays whole, in a window of its own that exceeds it.
    """
    turn = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"), escape(F.col("text")), F.lit(END))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + FRAME)
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_order))
    rows = rows.withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
    # The system turn stands in every window, so it takes its share of the budget first.
    taken = F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(conversation)
    rows = (rows.withColumn("room", F.greatest(budget - taken, F.lit(1)).cast("long"))
            .withColumn("own", F.when(F.col("system"), 0).otherwise(F.col("tokens")).cast("long")))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = written(rows.withColumn("before", F.sum("own").over(earlier) - F.col("own")).drop("turn"), "turns")
    starts = window_starts(rows.filter(~F.col("system")).select("conv_id", "place", "room", "own", "before"), history)
    # Each start goes in just before its turn, so that a running sum numbers the windows; a join would lose missing ids.
    marked = rows.withColumn("opens", F.lit(0)).unionByName(starts.withColumn("opens", F.lit(1)), allowMissingColumns=True)
    so_far = conversation.orderBy("place", F.desc("opens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = marked.withColumn("window", F.sum("opens").over(so_far).cast("int")).filter(F.col("opens") == 0)
    rows = rows.withColumn("last", F.max("window").over(conversation))
    # A turn goes to its own window and, as history, to the next; the system turn to all.
    until = F.when(F.col("system"), F.col("last")).otherwise(F.least(F.col("window") + 1, F.col("last")))
    placed = rows.select(
        "conv_id", "room", F.explode(F.sequence("window", until)).alias("window"),
        F.struct("place", turn.alias("formatted"), "system", "own", "tokens", "before", F.col("window").alias("home"),
                 (F.col("role") == "assistant").alias("target")).alias("item"))
    windows = placed.groupBy("conv_id", "window").agg(F.first("room").alias("room"),
                                                      F.sort_array(F.collect_list("item")).alias("items"))
    fresh = F.filter("items", lambda x: (x["home"] == F.col("window")) & ~x["system"])
    new = F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x["own"])
    windows = (windows.withColumn("begins", F.get(fresh, F.lit(0))["before"])
               .withColumn("spare", F.least(F.col("room") - new, F.lit(history))))
    kept = F.filter("items", lambda x: x["system"] | (x["home"] == F.col("window"))
                    | (F.col("begins") - x["before"] <= F.col("spare")))
    windows = windows.withColumn("items", kept)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,length:int,repeated:boolean,loss:boolean>>").alias("turns"))
    turns = F.aggregate("items", start, lambda done, x: F.struct(
        (done["at"] + F.length(x["formatted"])).alias("at"),
        F.concat(done["turns"], F.array(F.struct(
            done["at"].alias("start"), F.length(x["formatted"]).alias("length"),
            (x["home"] != F.col("window")).alias("repeated"),
            (x["target"] & (x["home"] == F.col("window"))).alias("loss")))).alias("turns")))["turns"]
    return windows.select(
        "conv_id", "window",
        F.aggregate("items", F.lit(0).cast("long"), lambda total, x: total + x["tokens"]).alias("n_tokens"),
        F.array_join(F.transform("items", lambda x: x["formatted"]), "").alias("formatted"), turns.alias("turns"))


def read_turns(formatted: Column, turns: Column) -> Column:
    """The turns of a formatted window that aren't repeated: role, text and loss, unescaped."""
    def parsed(turn: Column) -> Column:
        whole = F.substring(formatted, turn["start"] + 1, turn["length"] - len(END))
        return F.struct(unescape(F.substr(F.substring_index(whole, "|>", 1), F.lit(3))).alias("role"),
                        unescape(F.substr(whole, F.instr(whole, "|>") + F.lit(3))).alias("text"), turn["loss"].alias("loss"))

    return F.transform(F.filter(turns, lambda turn: ~turn["repeated"]), parsed)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Checksums for each conversation, read back from its windows.

    turns_sha256 covers role, line break, text and line break of every turn, loss_sha256 all text under the loss mask.
    """
    texts = windows.select("conv_id", "window", F.length("formatted").alias("chars"),
                           read_turns(F.col("formatted"), F.col("turns")).alias("turns"))
    whole = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns"))).alias("windows"),
                                         F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    whole = whole.withColumn("turns", F.flatten(F.transform("windows", lambda x: x["turns"]))).drop("windows")
    loss = F.array_join(F.transform(F.filter("turns", lambda x: x["loss"]), lambda x: x["text"]), "")
    turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return (whole.withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars", "n_windows"))
