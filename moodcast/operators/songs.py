"""The same song under different spellings: an exact edit-distance join of titles and artists.

A title or artist may differ by one edit per full eight characters. If two strings differ by at most ``k`` edits and one is
cut into ``k + 1`` segments, some segment stands unchanged in the other, near its own place. Each string is therefore
indexed by its segments and looked up by such substrings. A candidate needs a hit in its title and in its artist, so
neither a common word nor an artist with very many songs brings all their songs together.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.operators.graphs import connected_components

#: One edit is allowed for so many characters.
CHARACTERS_PER_EDIT = 8
#: Titles that may differ by more edits are rare and have too many substrings; they are found by their artist alone.
MOST_EDITS = 4
_BRACKETS = re.compile(r"\([^()]*\)|\[[^\[\]]*\]")


def compared(text: str, title: bool = False) -> str:
    """A title or artist as it is compared: without case, accents and punctuation; titles also without additions."""
    short = _BRACKETS.sub("", text).split(" - ")[0] if title else text
    plain = "".join(c for c in unicodedata.normalize("NFD", short.lower()) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"[\W_]+", " ", plain).strip() or text


def segment_keys(text: str) -> list[str]:
    """Keys of a string as the shorter one of a pair: its segments, for each number of edits a longer one can allow."""
    n, keys = len(text), []
    for edits in range(n // CHARACTERS_PER_EDIT, n // (CHARACTERS_PER_EDIT - 1) + 1):
        if edits > MOST_EDITS:
            keys.append(f"{edits}")
        else:
            keys += [f"{edits}.{n}.{i}.{text[at : at + size]}" for i, (at, size) in enumerate(_segments(n, edits + 1))]
    return keys


def substring_keys(text: str) -> list[str]:
    """Keys of a string as the longer one of a pair: where segments of shorter ones can stand in it."""
    n = len(text)
    edits = n // CHARACTERS_PER_EDIT
    if edits > MOST_EDITS:
        return [f"{edits}"]
    keys = set()
    for shorter in range(n - edits, n + 1):
        for i, (at, size) in enumerate(_segments(shorter, edits + 1)):
            moved = n - shorter  # edits before the segment shift it from the left, those after it from the right
            low = max(0, at - i, at + moved - (edits - i))
            high = min(n - size, at + i, at + moved + (edits - i))
            keys.update(f"{edits}.{shorter}.{i}.{text[start : start + size]}" for start in range(low, high + 1))
    return sorted(keys)


def _segments(length: int, count: int) -> list[tuple[int, int]]:
    """Start and size of ``count`` segments of nearly equal size, the shorter ones first."""
    size, longer = divmod(length, count)
    sizes = [size + (i >= count - longer) for i in range(count)]
    return [(sum(sizes[:i]), sizes[i]) for i in range(count)]


def _compared_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        titles = [compared(t, title=True) for t in batch.column("title").to_pylist()]
        artists = [compared(a) for a in batch.column("artist").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(titles, pa.string()), pa.array(artists, pa.string())], [*batch.schema.names, "t", "a"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and look-up keys. Which of two forms is the longer can differ between title and artist."""
    for batch in batches:
        for t, a in zip(batch.column("t").to_pylist(), batch.column("a").to_pylist(), strict=True):
            digits = "|".join("".join(c for c in part if c.isdecimal()) for part in (t, a))
            ways = ((True, 0, segment_keys(t), segment_keys(a)), (False, 0, substring_keys(t), substring_keys(a)),
                    (True, 1, segment_keys(t), substring_keys(a)), (False, 1, substring_keys(t), segment_keys(a)))
            found = [(indexed, f"{way}|{digits}|{x}|{y}") for indexed, way, xs, ys in ways for x in xs for y in ys]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t] * len(found)), pa.array([a] * len(found)), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["t", "a", "indexed", "key"])


def same_songs(spellings: DataFrame) -> DataFrame:
    """``spellings`` (``title``, ``artist`` and any counts) with ``song``, equal for all spellings of one song."""
    formed = spellings.mapInArrow(_compared_forms, T.StructType([*spellings.schema]).add("t", "string").add("a", "string"))
    forms = formed.select("t", "a").distinct()
    keys = forms.mapInArrow(_keys, "t string, a string, indexed boolean, key string").withColumn("key", F.xxhash64("key"))
    one, other = keys.where("indexed").select("key", F.struct("t", "a").alias("x")), keys.where("not indexed").select("key", F.struct("t", "a").alias("y"))
    pairs = one.join(other, "key").where("x != y").select("x", "y").distinct()

    def close(part: str):
        x, y = F.col(f"x.{part}"), F.col(f"y.{part}")
        return F.levenshtein(x, y) <= F.floor(F.greatest(F.char_length(x), F.char_length(y)) / CHARACTERS_PER_EDIT)

    name = lambda form: F.concat_ws("\n", f"{form}.t", f"{form}.a")
    digits = lambda c: F.regexp_replace(c, r"[^\p{Nd}]", "")
    same_digits = (digits("x.t") == digits("y.t")) & (digits("x.a") == digits("y.a"))
    groups = connected_components(pairs.where(close("t") & close("a") & same_digits).select(name("x").alias("x"), name("y").alias("y")))
    named = formed.withColumn("node", F.concat_ws("\n", "t", "a")).join(groups, "node", "left")
    return named.withColumn("song", F.coalesce("component", "node")).drop("node", "component", "t", "a")
