"""Small made-up tables for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Odd texts: missing, empty, white space only, one word, control characters, other scripts.
ODD = [None, "", " \n\t ", "word", "a\x00b \x1c c", "Σίσυφος  и\xa0мир", "!!! ### $$$", "\n\n\na b\n\n", "<|endoftext|> <s>"]
SYLLABLES = {"en": ["the", "ing", "tion", "wh", "er"], "de": ["sch", "ung", "ein", "pf", "zu"]}


def text(lang: str, words: int, seed: int) -> str:
    """Made-up prose from a language's syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """A documents table with ids from 0; ``columns`` may give lang and source."""
    n = len(texts)
    langs, sources = columns.get("lang", [None] * n), columns.get("source", ["a"] * n)
    return spark.createDataFrame([(k, t, lang, source, len(t or "")) for k, (t, lang, source) in
                                  enumerate(zip(texts, langs, sources))], DOCUMENTS)
