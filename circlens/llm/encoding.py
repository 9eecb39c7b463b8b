"""Token ids of whole texts, encoding each distinct word once per Python worker.

Byte-pair tokenizers split a text at white space before they merge anything,
so the ids of a text are the ids of its words in order.  Web text repeats its
words, and a look-up is much cheaper than an encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import compress, filterfalse
from operator import not_
from string import punctuation
from unicodedata import is_normalized

from tokenizers import Tokenizer

# Unicode's White_Space characters, where the tokenizers split.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word keeps the one space before it; other white space stands alone.
WITH_SPACE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
WITHOUT_SPACE = re.compile(f"[^{SPACE}]+")
# Where these stand, white space must be split with care.
OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c) not in " \n" and re.match(f"[{SPACE}]", chr(c))]
UNEVEN_SPACE = ("  ", " \n", "\n ", "\n\n", *OTHER_SPACE)
# Signs that don't join the word before them; an apostrophe may.
SIGNS = punctuation.replace("'", "")
# Byte-level vocabularies write each byte as a character: its own if that can be printed, else the next one from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = {byte: chr(256 + k) for k, byte in enumerate(HIDDEN)}
# Python's str.split takes these for white space, Unicode doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Words that one worker remembers at most, at some 200 bytes each.
REMEMBERED_WORDS = 1_000_000


def words_with_space(text: str) -> list[str]:
    """Parts of a text that tokenize alone as they do in it, white space included.

    A part that doesn't begin with white space stands for itself and the space before it; the first one begins with
    a zero byte instead if no space precedes it.
    """
    if any(uneven in text for uneven in UNEVEN_SPACE) or "\0" in text:
        parts = WITH_SPACE.findall(text)
        return [part[1:] if part[0] == " " and part[1:2] not in ("", "\0", "\n") else "\0" + part for part in parts]
    return ("\0" + text.replace("\n", " \n")).split(" ")


def words_without_space(text: str) -> list[str]:
    """The words of a text."""
    return WITHOUT_SPACE.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class WordEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers.

    ``keeps_space`` says whether white space is part of the tokens (byte-level
    vocabularies) or dropped (vocabularies with word ends).  Strings that look
    like special tokens are ordinary text.
    """

    def __init__(self, path: str, keeps_space: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.keeps_space = keeps_space
        self.split = words_with_space if keeps_space else words_without_space
        # Words seen lately, and those seen before them, which go next unless they come again.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.lowers = self.ids("A") == self.ids("a")

    def ids(self, text: str) -> bytes:
        """The ids of a text, without looking at words."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _source(self, word: str) -> str:
        """The text that a word from ``split`` stands for."""
        if not self.keeps_space:
            return word
        return word[1:] if word[:1] == "\0" else word if word[:1] == "\n" else " " + word

    def _learn(self, words: set[str]) -> None:
        """Remember ``words``."""
        again = words & self.before.keys()
        self.known.update((word, self.before[word]) for word in again)
        # Signs after a letter are tokens of their own, and case may not matter.
        stems, ends = {}, set()
        for word in words - again:
            stem = word.rstrip(SIGNS)
            if not stem[-1:].isalpha():
                stem = word
            elif stem != word:
                ends.add(self._alone(word[len(stem):]))
            stems[word] = stem.lower() if self.lowers and stem.isascii() else stem
        others = []
        for word in filterfalse(self.known.__contains__, ends.union(stems.values())):
            # Letters alone pass the steps before the vocabulary's merges unchanged.
            if word.isalpha() and is_normalized("NFC", word) and not (self.lowers and word != word.lower()):
                symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                tokens = self.model.tokenize(BYTE_SYMBOLS[32] + symbols if self.keeps_space else symbols)
                self.known[word] = array("I", [token.id for token in tokens]).tobytes()
            else:
                others.append(word)
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(list(map(self._source, others)), add_special_tokens=False)):
            self.known[word] = array("I", encoding.ids).tobytes()
        for word, stem in stems.items():
            if word not in self.known:
                self.known[word] = self.known[stem] + (self.known[self._alone(word[len(stem):])] if len(stem) < len(word) else b"")

    def _alone(self, word: str) -> str:
        """What ``split`` would give for a word that no space precedes."""
        return "\0" + word if self.keeps_space else word

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        parts = [self.split(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.before = {}, self.known
        found = [list(map(self.known.get, part)) for part in parts]
        gaps = [list(compress(range(len(ids)), map(not_, ids))) for ids in found]
        self._learn({part[at] for part, missing in zip(parts, gaps) for at in missing})
        for part, ids, missing in zip(parts, found, gaps):
            for at in missing:
                ids[at] = self.known[part[at]]
        return list(map(b"".join, found))


@lru_cache(maxsize=2)
def encoder(path: str, keeps_space: bool) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path, keeps_space)
