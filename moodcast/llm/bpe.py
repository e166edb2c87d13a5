"""Exact byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its byte-pair encoding. An automaton over the vocabulary lists
the tokens that end at a position; the one that may follow the last token of what stands before it is the prefix's
last token. Following these tokens back from the end gives the ids, in time linear in the word, and the number of
tokens of every prefix comes with it.

Two tokens may stand side by side if no merge would have joined them across their border first. While a token grows,
its outermost part is replaced at the rank of the merge that takes it in; a pair of outer parts whose own merge ranks
lower than that would have been merged.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import cached_property

import ahocorasick
import numpy as np
import regex

#: Words, and pairs of tokens, whose results a Python process keeps. Rarer ones that come later are worked out again.
MOST_KEPT = 1 << 18

# Patterns that split text into words, as the two kinds of vocabulary files define them.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Marks the last character of a word in vocabularies whose tokens say where a word ends.
_LAST = 0x1000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class _Kept(dict):
    """Results of ``make`` by argument. When full it keeps what it has: the most frequent words come early."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < MOST_KEPT:
            self[key] = value
        return value


class BytePairVocabulary:
    """Encodes, counts and decodes with the vocabulary of a ``tokenizer.json`` file's text.

    Supports byte-level models with and without an end-of-word suffix. Special tokens written in a text are read as
    those tokens; none are added.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pieces = spec["pre_tokenizer"].get("pretokenizers", [])
        pattern = next((p["pattern"]["Regex"] for p in pieces if p["type"] == "Split"), None)
        self.find = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") if pattern else BYTE_LEVEL_WORDS).findall
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.composed, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

        self.ids = {self._units(token): i for token, i in model["vocab"].items()}
        self.lengths = {i: len(token) for token, i in self.ids.items()}
        # Merges by token id, not by text: every Python process holds them. ``made_at`` is the rank of a token's first merge.
        none = array("i", [-1]) * (max(self.lengths) + 1)
        self.rank, self.made_at, self.halves = {}, none[:], (none[:], none[:])
        for rank, merge in enumerate(model["merges"]):
            left, right = map(self._units, merge if isinstance(merge, list) else merge.split(" "))
            pair, whole = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.rank[pair[0] << 32 | pair[1]] = rank
            if self.made_at[whole] < 0:
                self.made_at[whole], self.halves[0][whole], self.halves[1][whole] = rank, *pair
        self.longest = max(self.lengths.values())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in self.ids.items():
            if len(token) == 1 or self.made_at[i] >= 0:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()

        self.to_units = dict(enumerate(byte_characters()))
        self.fits = _Kept(self._may_follow)
        self.word_ids = _Kept(lambda word: array("i", self.encode_word(word)).tobytes())
        self.word_count = _Kept(self.count_word)

    @cached_property
    def bytes(self) -> dict[int, bytes]:
        """What each id decodes to."""
        byte = {c: b for b, c in self.to_units.items()}
        found = {i: t.encode() for t, i in self.special.items()}
        for token, i in self.ids.items():
            text = bytes(byte[chr(ord(c) % _LAST)] for c in token)
            found[i] = text + b" " if token and ord(token[-1]) >= _LAST else text
        return found

    def _units(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            token = token[: -len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + _LAST)
        return token

    def _outer(self, token: int, side: int) -> Iterable[tuple[int, float]]:
        """The parts that were outermost while the token grew, each with the rank at which it was taken in."""
        until = float("inf")
        while True:
            yield token, until
            if self.made_at[token] < 0:
                return
            until, token = self.made_at[token], self.halves[side][token]

    def _may_follow(self, pair: int) -> bool:
        first, second = pair >> 32, pair & 0xFFFFFFFF
        after = list(self._outer(second, 0))
        for left, left_until in self._outer(first, 1):
            for right, right_until in after:
                rank = self.rank.get(left << 32 | right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def _last_tokens(self, units: str) -> list[int]:
        """The last token of every non-empty prefix, by the position of its last character."""
        last, fits, lengths = [-1] * len(units), self.fits, self.lengths
        for end, token in self.automaton.iter(units):
            if last[end] < 0 and (lengths[token] > end or fits[last[end - lengths[token]] << 32 | token]):
                last[end] = token
        return last

    def _word_units(self, word: str) -> str:
        return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.to_units)

    def encode_word(self, word: str) -> list[int]:
        units = self._word_units(word)
        if self.suffix:
            units = units[:-1] + chr(ord(units[-1]) + _LAST)
        last, found, end = self._last_tokens(units), [], len(units) - 1
        while end >= 0:
            found.append(last[end])
            end -= self.lengths[last[end]]
        return found[::-1]

    def count_word(self, word: str) -> int:
        """The number of tokens of ``word``: the last of the counts up to each place inside it."""
        units, count = self._word_units(word), [0]
        if self.suffix:
            units = units[:-1] + chr(ord(units[-1]) + _LAST)
        for end, token in enumerate(self._last_tokens(units), 1):
            count.append(count[end - self.lengths[token]] + 1)
        return count[-1]

    def prefix_counts(self, word: str) -> list[int]:
        """The number of tokens of each non-empty prefix of ``word``, taken as a word of its own."""
        units = self._word_units(word)
        ends = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in word]).tolist()
        last, count = self._last_tokens(units), [0]
        for end, token in enumerate(last, 1):
            count.append(count[end - self.lengths[token]] + 1)
        if not self.suffix:
            return [count[end] for end in ends]
        return [next(count[start] + 1 for start in range(max(0, end - self.longest), end)
                     if self._may_end(units[start : end - 1] + chr(ord(units[end - 1]) + _LAST), last[start - 1] if start else None))
                for end in ends]

    def _may_end(self, token: str, before: int | None) -> bool:
        found = self.ids.get(token)
        return found is not None and (before is None or self.fits[before << 32 | found])

    def normalise(self, text: str) -> str:
        if self.composed and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # letter by letter: a capital sigma at the end of a word gets no special form
        return text.replace("Σ", "σ").lower() if self.lower else text

    def parts_of(self, text: str) -> Iterable[tuple[int | None, list[str]]]:
        """The text as special tokens, and lists of the words between them."""
        if not any(token in text for token in self.special):
            yield None, self.find(self.normalise(text))
            return
        for part in self.split_special.split(text):
            if part in self.special:
                yield self.special[part], []
            elif part:
                yield None, self.find(self.normalise(part))

    def encode(self, text: str) -> np.ndarray:
        found = []
        for special, words in self.parts_of(text):
            found.append(np.array([special], np.int32) if special is not None else
                         np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), np.int32))
        return np.concatenate(found) if found else np.empty(0, np.int32)

    def count(self, text: str) -> int:
        return sum(1 if special is not None else sum(map(self.word_count.__getitem__, words))
                   for special, words in self.parts_of(text))

    def longest_within(self, text: str, budget: int) -> int:
        """The most leading characters whose tokens, and those of all shorter prefixes, number at most ``budget``.

        Only words that may cross the budget are looked at by prefix; a character has at most four tokens.
        """
        count = before = 0
        for part in self.split_special.split(text) if self.special else [text]:
            if part in self.special:
                if count == budget:
                    return before + len(part) - 1
                count += 1
            elif part:
                part, at = self.normalise(part), 0
                for word in self.find(part):
                    at = part.index(word, at)
                    if count + 4 * len(word) > budget:
                        for length, tokens in enumerate(self.prefix_counts(word)):
                            if count + tokens > budget:
                                return before + at + length
                    count += self.word_count[word]
                    at += len(word)
            before += len(part)
        return before

    def text_prefix_counts(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the vocabulary reads it, and the number of tokens of each of its non-empty prefixes.

        Words are divided as in the whole text. White space between words that has no token of its own keeps the count.
        """
        read, counts, before = [], [], 0
        for part in self.split_special.split(text) if self.special else [text]:
            if not part:
                continue
            if part in self.special:
                read.append(part)
                counts.append(np.r_[np.full(len(part) - 1, before), before + 1])
                before += 1
                continue
            part = self.normalise(part)
            here, at = np.full(len(part), -1), 0
            for word in self.find(part):
                start = part.index(word, at)
                here[at:start] = before
                at = start + len(word)
                here[start:at] = before + np.array(self.prefix_counts(word))
                before = int(here[at - 1])
            here[at:] = before
            read.append(part)
            counts.append(here)
        return "".join(read), np.concatenate(counts).astype(np.int32) if counts else np.empty(0, np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, BytePairVocabulary] = {}


def vocabulary(definition: str) -> BytePairVocabulary:
    """The vocabulary of a definition, made once in each Python process."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = BytePairVocabulary(definition)
    return _loaded[definition]
