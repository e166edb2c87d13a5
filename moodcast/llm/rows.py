"""Take listed rows out of a large table without moving the rest of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.bloom import may_contain, sized_filter


def parted(docs: DataFrame, listed: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, Column]:
    """Rows of ``docs`` surely not in ``listed``, the others, and the condition that joins these with ``listed``.

    ``listed`` names rows by ``doc_id`` and ``text_key``, the ``xxhash64`` of the text. Only the second part, which is
    about as large as the list, needs a join, so the texts of all other rows are never shuffled.
    """
    key = F.xxhash64(docs[text_col])
    perhaps = may_contain(*sized_filter(listed.select("text_key")), key)
    same = (key == listed["text_key"]) & docs[id_col].cast("long").eqNullSafe(listed["doc_id"])
    return docs.where(~perhaps), docs.where(perhaps), same


def without_rows(docs: DataFrame, listed: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the listed rows."""
    rest, others, same = parted(docs, listed, id_col, text_col)
    return rest.union(others.join(listed, same, "left_anti"))
