"""Personal data in whole texts: wide generators propose spans, boosted trees decide.

Addresses, numbers and cards in their common notations, with valid digits, always count (the base spans). Wider
patterns also propose other notations, which overlap and are often wrong. Gradient-boosted trees learn from format
and context to tell them apart: true examples are the corpus's base spans rewritten in those notations, false ones are
proposals that a check disproves, and a few invented texts give every kind some of both. A proposal that no check
disproves is taken if proposals of its kind with such a score are precise enough in the held-out half. Each half of the
examples is held out once, so that every example both teaches and tests; what either trees take is taken.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.spans import find_spans, replace_spans
from moodcast.llm.staging import stage
from moodcast.llm.trees import fit, score_sql

KINDS = ("email", "ip", "card", "phone")
# The common notations. A match starts where a run of its characters starts or the last match ended, and runs are
# taken whole, so that no text takes more than linear time.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?:(?:\.| \. ?|\. (?=(?:com|net|org|edu)\b)| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:, ?|\. |\[\.\])[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{3,6}(?:[ ._/-]{1,2}[0-9]{3,7}){2,5}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z+])\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,5}){2,5}(?![0-9A-Za-z])",
}
CUES = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|pay", "phone": "tel|phone|call|fax|mobil"}
# No feature tells what a check looks at, or the trees would only repeat the check.
FEATURES = ("kind_no", "cue", "joined", "brackets", "zero", "group")
#: How base spans are rewritten in the wider notations.
REWRITTEN = {
    "email": (r"^(.*)@(.*)\.([^.]*)$", ("$1 (at) $2 (dot) $3", "$1[at]$2[dot]$3", "$1 (at) $2.$3", "$1 @ $2.$3")),
    "ip": (r"\.", ("[.]", ", ", ". ")),
    "card": (r"([0-9]{4})[ -]?(?=[0-9])", ("$1.", "$1/", "$1  ")),
    "phone": (r"^\+[0-9]{1,3}[ .-]+\(?0?([0-9]{2,4})\)?[ .-]+", ("(0$1) ", "($1) ", "0$1 ", "$1-")),
}
# Invented texts to learn from besides the corpus. True values also follow words that announce them.
LEADS = ("", "and ", "see ", "of the ", "with ", "then ", "about ", "from ")
CUE_LEADS = ("mail: ", "contact ", "server ", "ip ", "card ", "pay with ", "call ", "phone: ")
TRUE_VALUES = ("ann.lee@example.org", "bob@mail.example.com", "192.0.2.7", "198.51.100.23", "4111 1111 1111 1111", "5555-5555-5555-4444",
               "+49 30 1234 5678", "+1 (407) 555-0123", "+44 20 7946 0123")
FALSE_VALUES = ("3 @ 5.00", "12 @ 1.5", "1, 2, 300, 4", "700, 15, 20, 900", "10. 20. 300. 40", "1234 5678 9012 3456", "1000 2000 3000", "1000 2000 3000 4000",
                "100 200 300", "10 20 30 40", "2026-01-02", "31.12.2026", "12/31/2026")
#: The precision that added spans of each kind need in the held-out half, if true and false proposals were equally many.
PRECISION = 0.9
#: How many of the false proposals pass a kind's check by chance, where that is known: one number in ten has a right check digit.
PASS_BY_CHANCE = {"card": 0.1}


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return F.regexp_replace(value, "[^0-9]+", ".").rlike(rf"^{part}(?:\.{part}){{3}}$")
    # the common notation has neither spaces nor brackets and always counts; others must end like a host name
    return value.rlike(r"^[^ (\[]*$|[^A-Za-z][A-Za-z]{2,}$")


def _found(text: Column, kind: str, pattern: str) -> Column:
    def described(span: Column) -> Column:
        value = span["value"]
        groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
        return F.struct(
            span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), span["end"].alias("end"), F.lit(kind).alias("kind"),
            value.alias("value"), span["before"].alias("before"), _valid(kind, value).cast("int").alias("valid"),
            F.lower(span["before"]).rlike(CUES[kind]).cast("int").alias("cue"), span["before"].rlike("[0-9A-Za-z]$").cast("int").alias("joined"),
            value.rlike(r"[(\[]").cast("int").alias("brackets"), value.rlike(r"^\(?0").cast("int").alias("zero"),
            (F.char_length(F.array_join(groups, "")) / F.greatest(F.size(groups), F.lit(1)) if kind != "email" else F.lit(0.0)).alias("group"))

    return F.transform(find_spans(text, pattern), described)


def _overlapping(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with their base spans and all wider proposals that overlap none of these."""
    text = F.col(text_col)
    some = F.coalesce(text.rlike("[0-9@]|[(\\[]at[)\\]]"), F.lit(False))

    def all_of(patterns: dict[str, str]) -> Column:
        return F.when(some, F.concat(*(_found(text, kind, patterns[kind]) for kind in KINDS))).otherwise(F.array())

    proposed = docs.withColumn("_base", F.filter(all_of(BASE), lambda s: s["valid"] == 1)).withColumn("_wide", all_of(WIDE))
    return proposed.withColumn("_other", F.filter("_wide", lambda s: ~_overlapping(s, F.col("_base")))).drop("_wide")


def _written(kind: str) -> Column:
    """A base span of this kind in each of the wider notations; a false proposal as it is."""
    pattern, notations = REWRITTEN[kind]
    value = F.col("x.s.value")
    return F.when(F.col("x.label") == 1, F.array(*(F.regexp_replace(value, pattern, notation) for notation in notations))).otherwise(F.array(value))


def _examples(docs: DataFrame, text_col: str) -> DataFrame:
    """Distinct true and false examples of all texts with their weights; each kind's true and false ones weigh the same."""
    invented = [(f"{lead}{value}",) for values, leads in ((TRUE_VALUES, LEADS + CUE_LEADS), (FALSE_VALUES, LEADS)) for value in values for lead in leads]
    spans = _candidates(docs.select(F.col(text_col).alias("text")).union(docs.sparkSession.createDataFrame(invented, "text string")), "text")
    labelled = spans.select(F.explode(F.concat(
        F.transform("_base", lambda s: F.struct(s.alias("s"), F.lit(1).alias("label"))),
        F.transform(F.filter("_other", lambda s: s["valid"] == 0), lambda s: F.struct(s.alias("s"), F.lit(0).alias("label"))))).alias("x"))

    def by_kind(column) -> Column:
        return F.coalesce(*(F.when(F.col("x.s.kind") == kind, column(kind)) for kind in KINDS))

    written = labelled.select("x", F.explode(by_kind(_written)).alias("written")).withColumn("text", F.concat("x.s.before", "written"))
    found = written.select("x.label", F.get(F.reverse(by_kind(lambda kind: _found(F.col("text"), kind, WIDE[kind]))), F.lit(0)).alias("s")).where("s.valid = label")
    half = F.pmod(F.xxhash64("s.before", "s.value"), F.lit(2)).alias("half")
    counted = found.groupBy(*(F.col(f"s.{f}").alias(f) for f in ("kind", *FEATURES)), "label", half).count()
    return stage(counted.withColumn("weight", F.col("count") / F.sum("count").over(Window.partitionBy("kind", "label", "half"))), "examples")


def _selection(learnt: DataFrame, held_out: DataFrame) -> str:
    """SQL that is true for spans ``s`` that trees take which learn from one half of the examples and are tested on the other."""
    model = fit(GBTClassifier(maxDepth=4, maxIter=10, seed=1, weightCol="weight"), learnt, list(FEATURES))
    scored = held_out.withColumn("score", F.expr(score_sql(model, list(FEATURES))))
    shares = scored.groupBy("kind", "score").agg(F.sum(F.col("weight") * F.col("label")).alias("true"), F.sum(F.col("weight") * (1 - F.col("label"))).alias("false"))
    least, sums = {}, {kind: [0.0, 0.0] for kind in KINDS}
    for r in shares.orderBy(F.desc("score")).collect():
        so_far = sums[r["kind"]]
        so_far[0] += r["true"]
        so_far[1] += r["false"] * PASS_BY_CHANCE.get(r["kind"], 1.0)
        if so_far[0] and so_far[0] >= PRECISION * sum(so_far):
            least[r["kind"]] = r["score"]
    cases = " ".join(f"WHEN s.kind = '{kind}' THEN {score!r}D" for kind, score in least.items())
    return f"({score_sql(model, [f's.{f}' for f in FEATURES])}) >= CASE {cases} ELSE double('inf') END" if cases else "false"


def learn_to_select(docs: DataFrame, text_col: str = "text") -> str:
    """SQL that is true for spans ``s`` to take besides the base spans."""
    examples = _examples(docs, text_col)
    first, second = (examples.where(f"half = {half}") for half in (0, 1))
    return f"s.valid = 1 AND ({_selection(second, first)} OR {_selection(first, second)})"


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of ``start, kind_no, end, kind`` in order.

    Positions are characters of the whole text, ``end`` exclusive. ``spans`` has the base spans and what the trees add;
    added spans overlap neither base spans nor each other. Null and empty texts have none. Columns of these names are
    replaced.
    """
    docs = docs.drop("base_spans", "spans")
    taken = learn_to_select(docs, text_col)
    rows = _candidates(docs, text_col)
    rows = rows.withColumn("_other", F.expr(f"array_sort(filter(_other, s -> {taken}))"))
    first = F.aggregate("_other", F.filter("_other", lambda s: F.lit(False)), lambda chosen, s: F.when(_overlapping(s, chosen), chosen).otherwise(
        F.concat(chosen, F.array(s))))

    def plain(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind_no", "end", "kind")))))

    return rows.withColumn("base_spans", plain(F.col("_base"))).withColumn("spans", plain(F.concat("_base", first))).drop("_base", "_other")


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``[EMAIL]``; all other columns stay as they are."""
    found = find_personal_data(docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns))), f"c{docs.columns.index(text_col)}")
    text = F.col(f"c{docs.columns.index(text_col)}")
    redacted = F.when(F.size("spans") > 0, replace_spans(text, F.col("spans"))).otherwise(text)
    return found.select(*((redacted if c == text_col else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
