"""Quality rules over whole texts, asked in the order that rejects most for the least work.

The rules form a cascade: a text meets the next rule only if no earlier one rejected it. What a rule costs and how
much it rejects is measured on a bounded sample first, and rules go by rejections per cost. The order changes the
work and never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts in the sample that orders the rules, and the longest that it takes: at most 20 MB reach the Spark driver.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 400, 50_000
WINDOW = 5
_SPACE = r"[ \t-\r]"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than space and ``\\t\\n\\v\\f\\r``."""
    return F.filter(F.split(text, f"{_SPACE}+"), lambda word: word != "")


def windows_of(words: Column) -> Column:
    """A hash for every run of five words."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once, its first occurrence included."""
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(windows)).otherwise(0)


def _covered(windows: Column) -> Column:
    # Numbers sort much faster than pairs, so half of each hash with its place finds the windows worth a closer look.
    half = F.lit(-1 << 31).cast("long")
    packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(half).bitwiseOR(i.cast("long"))))
    alike = _bind(packed, lambda p: F.filter(p, _beside(p, lambda x: x.bitwiseAND(half))))
    pairs = F.transform(alike, lambda x: _bind(x.bitwiseAND((1 << 31) - 1).cast("int"), lambda i: F.struct(F.get(windows, i).alias("hash"), i.alias("at"))))
    shared = _bind(F.array_sort(pairs), lambda p: F.filter(p, _beside(p, lambda x: x["hash"])))
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(F.array_sort(F.transform(shared, lambda x: x["at"])), none, lambda sum_, at: F.struct(
        (sum_["words"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("words"), at.alias("last")), lambda sum_: sum_["words"])


def _beside(values: Column, key: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
    """Whether an element of a sorted array has the key of the one before or after it."""
    return lambda x, i: key(F.get(values, i + 1)).eqNullSafe(key(x)) | key(F.get(values, i - 1)).eqNullSafe(key(x))


def echoes(words: Column) -> Column:
    """How many words equal the one before."""
    return F.size(F.filter(words, lambda word, i: F.get(words, i - 1).eqNullSafe(word)))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


#: What rules can ask of a text (never null), by name.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words_of(text)),
    "word_chars": lambda text: F.char_length(F.regexp_replace(text, f"{_SPACE}+", "")),
    "n_symbols": lambda text: F.size(F.split(text, r"[#*$%&|<>]")) - 1,
    "n_dup_lines": lambda text: _bind(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
    "n_lines": lambda text: F.size(_lines(text)),
    "n_repeat_words": lambda text: _bind(_bind(words_of(text), windows_of), repeated_words),
    "n_echoes": lambda text: _bind(words_of(text), echoes),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the measures that the rule names, in their order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


TOO_SHORT = Rule("too short", ("n_words",), lambda words: words < 10)
REPETITIVE = Rule("repetitive", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 20 * words)
SYMBOLS = Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words)
DUPLICATE_LINES = Rule("duplicate lines", ("n_dup_lines", "n_lines"), lambda copies, lines: 2 * copies > lines)
STUTTER = Rule("stutter", ("n_echoes", "n_words"), lambda echoes, words: 5 * echoes > words)
WORD_LENGTH = Rule("word length", ("word_chars", "n_words"), lambda chars, words: (chars < 2 * words) | (chars > 20 * words))
RULES = (TOO_SHORT, REPETITIVE, SYMBOLS, DUPLICATE_LINES, STUTTER, WORD_LENGTH)


def cheapest_first(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second on a sample of ``docs``."""
    fitting = docs.where(F.char_length(text_col) <= SAMPLE_CHARACTERS).select(F.col(text_col).alias("text"))
    texts = docs.sparkSession.createDataFrame([tuple(r) for r in fitting.take(SAMPLE_TEXTS)], "text string")
    scores = []
    for rule in rules:
        started = time.monotonic()
        rejected = texts.select(F.count_if(_rejects(rule, F.col("text")))).first()[0]
        scores.append((rejected / (time.monotonic() - started), rule))
    return [rule for _, rule in sorted(scores, key=lambda pair: -pair[0])]


def _rejects(rule: Rule, text: Column, known: dict[str, Column] | None = None) -> Column:
    known = known or {}
    return rule.rejects(*(known[m] if m in known else MEASURES[m](text) for m in rule.measures))


def passes(rules: list[Rule], text: Column, known: dict[str, Column] | None = None) -> Column:
    """Whether no rule rejects the text; later rules are only asked while none has. ``known`` has measures at hand."""
    text = F.coalesce(text, F.lit(""))
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(_rejects(rule, text, known), False).otherwise(kept)
    return kept


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` that pass all rules, as they are. A null text is judged as an empty one, which is too short."""
    return docs.where(passes(cheapest_first(docs, rules, text_col), F.col(text_col)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every text with ``base_failed`` (too short or repetitive) and ``kept`` (passes all rules).

    Null and empty texts have no words and fail. Repeated rows are judged alike; other columns are not read.
    """
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text"))).withColumn("windows", windows_of(F.col("words")))
    rows = rows.select("doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
                       *(MEASURES[m](F.col("text")).cast("long").alias(m) for m in measured[1:-1]),
                       repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"))
    known = {m: F.col(m) for m in measured} | {"n_echoes": echoes(F.col("words"))}
    failed = _rejects(TOO_SHORT, F.col("text"), known) | _rejects(REPETITIVE, F.col("text"), known)
    others = cheapest_first(docs, (SYMBOLS, DUPLICATE_LINES, STUTTER, WORD_LENGTH), text_col)
    rows = rows.withColumn("base_failed", failed)
    return rows.select("doc_id", *measured, "base_failed", (~F.col("base_failed") & passes(others, F.col("text"), known)).alias("kept"))
