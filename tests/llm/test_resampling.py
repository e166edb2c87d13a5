"""Importance resampling against a direct Python version."""

import collections
import hashlib
import math
import random
import re
import zlib

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from moodcast.llm import resampling
from moodcast.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(rows, target, percent=5):
    have, want = collections.Counter(), collections.Counter()
    for _, text in rows:
        have.update(_features(text)[1])
    for text in target:
        want.update(_features(text)[1])
    all_have, all_want = sum(have.values()) + 10000, sum(want.values()) + 10000
    found = []
    for doc, text in rows:
        n, features = _features(text)
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * all_have / ((have[b] + 1) * all_want))) for b in features)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        found.append((doc, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0], r[2]))
    drawn = percent * len(order) // 100
    return collections.Counter(found), [r[0] for r in order[:drawn]]


def test_weights_scores_and_ranks_match_python(spark, docs):
    rng = random.Random(3)
    word = lambda: rng.choice(["Alpha", "beta,", "gamma-delta", "ÉTÉ", "été", "x1", "İ", "中文", "_", "end.\n", "🙂"]) + rng.choice(["", "a", "b", "c"])
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(500, None), (501, ""), (502, " ,\x00\t"), (503, "one"), (504, "a" * 50_000), (505, " ".join(word() for _ in range(30_000))), rows[7], (None, rows[8][1])]
    target = [" ".join(word() for _ in range(40)) for _ in range(20)] + [None, ""]
    wanted = spark.createDataFrame([(t, "own") for t in target], "text string, doc_id string")
    got = resample(docs(rows), wanted, percent=20).collect()
    expected, drawn = _expected(rows, target, 20)
    assert collections.Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == expected
    ranks = sorted((r["rank"], r.doc_id) for r in got if r["rank"] is not None)
    assert [r for r, _ in ranks] == list(range(1, len(drawn) + 1)) and [d for _, d in ranks] == drawn


def test_texts_cut_into_pieces_keep_their_features(monkeypatch):
    splitter = Split(Regex(resampling.WORD), "removed", invert=True)
    text = "Ünder the  lamp, a 中文 b\n" * 40 + "x" * 90
    whole = resampling.text_features(text, splitter)
    for size in (1, 7, 64):
        monkeypatch.setattr(resampling, "PIECE_BYTES", size)
        count, hashes = resampling.text_features(text, splitter)
        assert count == whole[0] and sorted(hashes) == sorted(whole[1])


def test_documents_like_the_target_are_drawn(spark, docs):
    rng = random.Random(4)
    prose = lambda stem: " ".join(f"{stem}{rng.randrange(50)}" for _ in range(100))
    rows = [(i, prose("law" if i % 10 == 0 else "cook")) for i in range(400)]
    wanted = spark.createDataFrame([(prose("law"),) for _ in range(40)], "text string")
    drawn = [r.doc_id for r in resample(docs(rows), wanted).where("rank is not null").collect()]
    assert len(drawn) == 20 and all(d % 10 == 0 for d in drawn)


def test_empty_tables(docs):
    assert resample(docs([]), docs([(1, "a b")])).count() == 0
    assert resample(docs([(1, "a b")]), docs([])).first()["rank"] is None
