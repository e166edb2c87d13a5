"""Where patterns match in a text, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters before a match that are kept as its context, earlier matches included.
CONTEXT = 24
#: Matches that are added up at a time: appending to a long array copies it, so each block has a short one of its own.
BLOCK = 128


def find_spans(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left as ``start, end, value, before``, in characters, ``end`` exclusive.

    The text is divided at the matches; the lengths of what lies between them and of the matches add up to positions.
    """
    def last(text: Column) -> Column:
        return F.right(text, F.lit(CONTEXT))

    # one gap more than matches: the text after the last one, which is dropped
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(
        F.char_length(gap).alias("gap"), last(gap).alias("before"), value.alias("value")))
    found = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(sum_: Column, piece: Column) -> Column:
        start = sum_["at"] + piece["gap"]
        end = start + F.char_length(piece["value"])
        before = last(F.concat(sum_["last"], piece["before"]))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), last(F.concat(before, piece["value"])).alias("last"), F.concat(sum_["found"], F.array(span)).alias("found"))

    def add_block(sum_: Column, block: Column) -> Column:
        inside = F.aggregate(block, F.struct(sum_["at"].alias("at"), sum_["last"].alias("last"), found.alias("found")), add)
        return _once(inside, lambda b: F.struct(b["at"].alias("at"), b["last"].alias("last"), F.concat(sum_["found"], b["found"]).alias("found")))

    def in_blocks(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_) - 1, F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.slice(all_, i, F.least(F.lit(BLOCK), F.size(all_) - i)))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), found.alias("found"))
    return F.aggregate(_once(pieces, in_blocks), start, add_block, lambda sum_: sum_["found"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def replace_spans(text: Column, spans: Column, label: str = "kind") -> Column:
    """``text`` with each span replaced by its upper-case label in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(sum_: Column, span: Column) -> Column:
        gap = F.substring(text, sum_["at"] + 1, span["start"] - sum_["at"])
        parts = F.concat(sum_["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span[label]), F.lit("]"))))
        return F.when(span["start"] < sum_["at"], F.struct(F.greatest(sum_["at"], span["end"]).alias("at"), sum_["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"), parts.alias("parts")))

    return F.aggregate(F.array_sort(spans), start, add, lambda sum_: F.concat(
        F.array_join(sum_["parts"], ""), F.substring(text, sum_["at"] + 1, F.char_length(text))))
