"""The similarity join against all pairs in Python."""

import collections
import random
import re

import numpy as np
import pytest

from moodcast.llm import jaccard_join
from moodcast.llm.jaccard_join import connected_components, index_keys, least_difference, parity_map, similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, width=4):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _classes(rows, percent):
    sets = [_shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if label[i] != label[j] and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label, strict=True):
        if doc is not None:
            least[x] = min(doc, least.get(x, doc))
    return collections.Counter((doc, len(s), least.get(x) if s else doc) for (doc, _), s, x in zip(rows, sets, label, strict=True))


def _texts():
    """Made-up texts: small and large families of changed copies, passages that many share, and texts made of them only."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    passages, texts = [words(40) for _ in range(6)], []
    for size, length in [(2, 60), (3, 30), (40, 90), (4, 200), (30, 12), (1, 5)] * 2:
        base = words(length)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(length)] = rng.choice(["changed", f"x{rng.randrange(10**6)}"])
            texts.append(copy)
    texts += [words(70) + rng.choice(passages) + words(20) for _ in range(60)]
    texts += [sum(rng.sample(passages, 4), []) for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, t) for i, t in enumerate([None, "", " \n", "word", "Word", "one two", "one two three four", "a" * 30_000, "a b " * 2000])]
    return [*rows, rows[3], (None, rows[4][1]), (2000, rows[5][1].upper())]


@pytest.mark.parametrize(("percent", "common", "paired"), [(85, 5, 20), (85, 5, 128), (60, 5, 50)])
def test_classes_equal_all_pairs(docs, monkeypatch, percent, common, paired):
    monkeypatch.setattr(jaccard_join, "FEW", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)
    rows = _texts()
    got = similar_texts(docs(rows).selectExpr("doc_id", "text", "1 AS node", "2 AS key"), percent=percent).collect()
    assert collections.Counter(tuple(r) for r in got) == _classes(rows, percent)


@pytest.mark.parametrize("paired", [4, 20, 200])
def test_similar_sets_share_a_key_and_parity_never_exceeds_the_difference(monkeypatch, paired):
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)
    rng = np.random.default_rng(2)
    for _ in range(3000):
        one = np.unique(rng.integers(0, 1 << 40, rng.integers(1, 60)).astype(np.uint64))
        kept = one[rng.random(len(one)) > rng.random() * 0.3]
        other = np.unique(np.concatenate([kept, rng.integers(0, 1 << 40, rng.integers(0, 5)).astype(np.uint64)]))
        if not len(other):
            continue
        both = np.intersect1d(one, other)
        common = np.sort(rng.permutation(both)[: rng.integers(0, len(both) + 1)])
        assert least_difference(parity_map(one), parity_map(other)) <= len(one) + len(other) - 2 * len(both)
        for percent in (60, 85):
            if 100 * len(both) >= percent * (len(one) + len(other) - len(both)) and len(both) < max(len(one), len(other)):
                assert np.intersect1d(index_keys(one, common, percent), index_keys(other, common, percent)).size


def test_empty_table(docs):
    assert similar_texts(docs([])).count() == 0


def test_families_are_tied_by_component(spark, monkeypatch):
    """A thousand sets in two components that share an index entry need one tie."""
    ties = []
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: ties.append(links.count()) or connected_components(links))
    sets = spark.range(1000).selectExpr("id AS node", "10L AS n", "unhex('0000000000000000') AS parity")
    apart = sets.selectExpr("node", "n", "7L AS key", "1000L AS times", "IF(node < 998, 0L, 998L) AS component")
    pairs = {tuple(r) for r in jaccard_join._blocks(sets, apart, 85).collect()}
    assert ties == [1] and pairs == {(a, b) for a in range(998) for b in (998, 999)}
