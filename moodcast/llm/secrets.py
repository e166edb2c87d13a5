"""Secrets in whole texts: values after a secret's name and long tokens are candidates, a random forest removes the false ones.

The forest sees a candidate's length and make-up, how often it changes between letters and digits, how much of it common
words cover, the document's path and the words before it. It learns from labelled findings. A fixed set of invented ones,
secrets as well as hashes, identifiers and placeholders that look like them, is always among them, so that the same text
is judged alike in small and large tables.
"""

from __future__ import annotations

import random

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.spans import find_spans
from moodcast.llm.trees import fit, score_sql

NAME = r"""[A-Za-z0-9_-]*?(?i:token|secret|passw(?:or)?d|(?:api|access|private)[ _-]?key)["']? {0,4}[:=] {0,4}"""
# A name with its value (a word before a sign is looked at first, as few are), in quotes or up to the next space, but no function calls; and long tokens anywhere. A token ends
# at an equals sign, unless that only fills it up.
CANDIDATE = (rf"""(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++(?: [Kk][Ee][Yy])?["']? {{0,4}}[:=]){NAME}(?:["'][^\s"']++|(?![A-Za-z_][A-Za-z0-9_.]*+\()[^\s"'<>,;:=][^\s"'<>,;]*(?<![.)]))"""
             r"|(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![A-Za-z0-9_+/=-]))?")
#: What of a candidate is not its value.
ASSIGNED = rf"""^{NAME}(?:["'](?=[^\s"'])|(?=[^\s"'<>,;:=]))"""
TEST_PATH = "(?i)test|example|sample|fixture|mock"
#: Words before a value that say it is no secret, and beginnings that issuers give their keys.
HARMLESS = r"(?i)(?:commit|revision|sha-?[0-9]*|md5|hash|checksum|digest|etag|[ug]uid|\bid|build|version|file|image)[^A-Za-z0-9]{0,4}$"
ISSUED = "^(?:A[KS]IA[A-Z0-9]{16}$|gh[oprsu]_|sk_live_|xox[abp]-|AIza)"
PLACEHOLDER = r"(?i)your|example|placeholder|dummy|\$\{|(.)\1{4}"
UUID = "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
FEATURES = ("n_chars", "changes", "digits", "capitals", "in_words", "test_path", "assigned", "harmless", "issued", "placeholder", "uuid")
COMMON_WORDS = 300
INVENTED = 1200


def common_words(docs: DataFrame, text_col: str = "text") -> str:
    """A pattern for the most frequent words of four letters or more in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    frequent = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect()
    return "|".join(sorted((r["word"] for r in frequent), key=lambda w: (-len(w), w))) or "(?!)"


def invented_findings(seed: int = 1, count: int = INVENTED) -> list[tuple[str, str, float]]:
    """Made-up texts with one candidate each, their paths, and 1.0 for secrets or 0.0 for what only looks like one."""
    rng = random.Random(seed)
    some = lambda characters, n: "".join(rng.choice(characters) for _ in range(n))
    hexadecimal, capitals = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    mixed = capitals + capitals[:26].lower()
    names = ("token", "secret", "password", "passwd", "api_key", "API_KEY", "access_key", "client_secret", "auth-token", "private key")
    words = ("river", "summer", "dragon", "monkey", "changeme", "hunter", "garden", "letmein")
    values = (lambda: some(hexadecimal, rng.choice((32, 40, 64))), lambda: some(mixed, rng.randrange(10, 44)), lambda: some(mixed + "+/", 40),
              lambda: rng.choice(words) + some("0123456789", rng.randrange(1, 5)), lambda: some(mixed, rng.randrange(6, 10)) + rng.choice("!$%&") + some("0123456789", 2))
    issued = (lambda: "AKIA" + some(capitals, 16), lambda: "ghp_" + some(mixed, 36), lambda: "sk_live_" + some(mixed, 24), lambda: "AIza" + some(mixed, 35))
    uuid = lambda: "-".join(some(hexadecimal, n) for n in (8, 4, 4, 4, 12))
    harmless = ("commit ", "revision ", "sha256: ", "sha1 ", "md5=", "checksum: ", "hash ", "etag: ", "digest ", "id=", "uuid ", "build ", "file ")
    placeholders = (lambda: f"your_{rng.choice(names)}_{rng.randrange(9)}".replace(" ", "_"), lambda: rng.choice("xX0a") * rng.randrange(6, 30) + some("123", 2),
                    lambda: f"example-{rng.choice(words)}{rng.randrange(99)}", lambda: f"${{{rng.choice(words).upper()}_{rng.randrange(9)}}}")
    plain = ("and then ", "see ", "the ", "", "of ")
    assigned = lambda value: rng.choice(names) + rng.choice((' = "{}"', ": {}", "={}", "='{}'", '": "{}"')).format(value)
    kinds = ((1.0, lambda: assigned(rng.choice(values)())), (1.0, lambda: rng.choice(plain) + rng.choice(issued)()),
             (0.0, lambda: rng.choice(harmless) + some(hexadecimal, rng.choice((16, 32, 40, 64)))), (0.0, lambda: rng.choice(harmless + plain) + uuid()),
             (0.0, lambda: rng.choice(plain) + some(hexadecimal, rng.choice((32, 40, 64)))), (0.0, lambda: assigned(rng.choice(placeholders)())),
             (0.0, lambda: rng.choice(plain) + "".join(rng.choice(words) for _ in range(3)) + some("0123456789", 2)), (1.0, lambda: assigned(rng.choice(values)())))
    found = []
    for i in range(count):
        label, text = kinds[i % len(kinds)]
        found.append((f"{rng.choice(plain)}{text()} and", rng.choice(("src/app", "docs", "tests/unit")), label))
    return found


def candidates(words: str, text_col: str = "text", path_col: str | None = None) -> Column:
    """An array of possible secrets with what the forest asks of them."""
    path = F.coalesce(F.col(path_col), F.lit("")) if path_col else F.lit("")

    def cut(span: Column) -> Column:
        value = F.regexp_replace(span["value"], ASSIGNED, "")
        start = span["end"] - F.char_length(value)
        return F.struct(start.alias("start"), span["end"].alias("end"), value.alias("value"), span["before"].alias("before"), (start > span["start"]).cast("int").alias("assigned"))

    def described(span: Column) -> Column:
        value, size = span["value"], F.char_length(span["value"])

        def share(text: Column, pattern: str) -> Column:
            return 1 - F.char_length(F.regexp_replace(text, pattern, "")) / size

        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), value.alias("value"), size.alias("n_chars"),
            (F.size(F.split(value, r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / size).alias("changes"),
            share(value, "[0-9]").alias("digits"), share(value, "[A-Z]").alias("capitals"), share(F.lower(value), words).alias("in_words"),
            path.rlike(TEST_PATH).cast("int").alias("test_path"), span["assigned"].alias("assigned"),
            span["before"].rlike(HARMLESS).cast("int").alias("harmless"), value.rlike(ISSUED).cast("int").alias("issued"),
            value.rlike(PLACEHOLDER).cast("int").alias("placeholder"), value.rlike(UUID).cast("int").alias("uuid"))

    found = F.transform(find_spans(F.coalesce(text_col, F.lit("")), CANDIDATE), cut)
    return F.transform(F.filter(found, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")), described)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = "source") -> DataFrame:
    """``doc_id, start, end, value_sha256, probability`` for each secret, in characters, ``end`` exclusive.

    A secret has letters and digits. ``findings`` are labelled findings to learn from besides the invented ones: ``text``
    with a candidate and what surrounds it, ``path`` and ``label`` (1 for a secret). They should be a sample that fits in
    memory. Null and empty texts have no secrets; repeated rows repeat theirs; an empty table gives an empty result.
    """
    words = common_words(docs, text_col)
    examples = docs.sparkSession.createDataFrame(invented_findings(), "text string, path string, label double")
    if findings is not None:
        examples = examples.union(findings.select("text", "path", F.col("label").cast("double")))
    examples = examples.select("label", F.explode(candidates(words, "text", "path")).alias("c")).select("c.*", "label")
    forest = fit(RandomForestRegressor(numTrees=30, maxDepth=6, seed=1), examples.select(*FEATURES, "label"), list(FEATURES))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.explode(candidates(words, text_col, path_col)).alias("c"))
    return rows.withColumn("probability", F.expr(score_sql(forest, [f"c.{f}" for f in FEATURES]))).where("probability >= 0.5").select(
        "doc_id", "c.start", "c.end", F.sha2("c.value", 256).alias("value_sha256"), F.round("probability", 6).alias("probability"))
