"""Token jobs against the tokenizers library, and archives there and back."""

import gzip
import hashlib
import itertools
import random
import string
import sys
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodcast.llm.archives import convert_arcs, read_warcs
from moodcast.llm.bpe import BytePairVocabulary
from moodcast.llm.tokens import count_tokens, decode_ids, encode_texts, longest_within, prefix_token_counts, tokens_upto

ODD = ["", " ", "a" * 3000, "<|endoftext|> b<|endoftext|>", "WE'RE  we'll\n\n x", "ΣΑΣ İé ﬁ 中文 🙂​\x85", " " * 300 + "x", "the" * 200]


def _texts():
    rng = random.Random(0)
    return ODD + ["".join(rng.choice("aabetiong  \n\t'sreLD019!?.,-éßΣ中🙂́") for _ in range(rng.randrange(80))) for _ in range(400)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_counts_equal_the_library(docs, vocabulary_folder, name):
    path, texts = f"{vocabulary_folder}/{name}", _texts()
    library = Tokenizer.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    table = docs([*enumerate(texts), (len(texts), None)])
    ids = {r.doc_id: r.token_ids for r in encode_texts(table, path).collect()}
    assert [ids[i] for i in range(len(texts))] == expected and ids[len(texts)] == []
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table, path, 9).collect()}
    assert [counts[i] for i in range(len(texts))] == [(len(t.encode()), len(e)) for t, e in zip(texts, expected, strict=True)]


def test_ids_decode_to_the_text(docs, vocabulary_folder):
    path = f"{vocabulary_folder}/byte_bpe_50k.json"
    both = decode_ids(encode_texts(docs(list(enumerate(_texts()))).withColumn("copy", F.col("text")), path), path)
    assert both.where("decoded != copy").count() == 0


def test_prefix_counts_answer_budget_questions(docs, vocabulary_folder):
    path = f"{vocabulary_folder}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    table = prefix_token_counts(docs([(1, "Unbelievable tales of tokenization"), (2, None)]), path)
    row = table.select("text", "counts", longest_within(F.col("counts"), 4).alias("fits"), tokens_upto(F.col("counts"), F.lit(12)).alias("word")).first()
    exact = [len(library.encode(row.text[: i + 1], add_special_tokens=False).ids) for i in range(len(row.text))]
    assert row.counts == exact and row.word == exact[11]
    assert row.fits == next(i for i, n in enumerate(exact) if n > 4)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cuts_equal_those_from_all_prefixes(docs, vocabulary_folder, name):
    path, table = f"{vocabulary_folder}/{name}", docs(list(enumerate(_texts())))
    cuts = {r.doc_id: r.n_within for r in count_tokens(table, path, 9).where("n_tokens > 9").collect()}
    exact = {r.doc_id: r.n for r in prefix_token_counts(table, path).select("doc_id", longest_within(F.col("counts"), 9).alias("n")).collect()}
    assert len(cuts) > 200 and all(exact[i] == n for i, n in cuts.items())


def test_kept_words_take_bounded_memory(vocabulary_folder):
    with open(f"{vocabulary_folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        words = BytePairVocabulary(file.read())
    words.encode(" ".join(map("".join, itertools.product(string.ascii_lowercase, repeat=4))))
    assert sys.getsizeof(words.word_ids) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in words.word_ids.items()) < 50e6


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_vocabulary_takes_little_memory(vocabulary_folder, name):
    with open(f"{vocabulary_folder}/{name}", encoding="utf-8") as file:
        definition = file.read()
    tracemalloc.start()
    try:
        words = BytePairVocabulary(definition)
        assert len(words.encode("some words")) and tracemalloc.get_traced_memory()[0] < 25e6
    finally:
        tracemalloc.stop()


def test_archives_of_both_versions_convert(spark, scratch_dir):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"<p>made up page</p>" * 10
    short = b"HTTP/1.1 200 OK\r\n\r\nshort\n\nWARC/1.0\r\n"

    def archive(version, fields, records):
        body = f"{version} 0 test\n{fields}\n".encode()
        more = " 200 - - 0 x" if version == 2 else ""
        lines = [f"filedesc://x 0.0.0.0 19990101000000 text/plain{more} {len(body)}\n".encode() + body]
        lines += [f"{url} 192.0.2.1 {date} text/html{more} {len(content)}\n".encode() + content for url, date, content in records]
        return b"\n".join(lines) + b"\n"

    first = archive(1, "URL IP-address Archive-date Content-type Archive-length", [("http://a/ b", "20000101000001", page), ("http://a/s", "20000101000002", short)])
    second = archive(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
                     [("http://b/", "20000101000000", page), ("http://b/s", "20000101000002", short), ("dns:b", "20000101000002", b"192.0.2.1")])
    for name, content in (("one.arc", first), ("two.arc.gz", gzip.compress(second))):
        with open(f"{scratch_dir}/{name}", "wb") as file:
            file.write(content)
    paths = spark.createDataFrame([(f"file://{scratch_dir}/{n}",) for n in ("one.arc", "two.arc.gz")], "path string")
    rows = {r.target_uri: r for r in read_warcs(convert_arcs(paths, f"file://{scratch_dir}/warc")).collect() if r.record_type != "warcinfo"}
    assert {u: r.record_type for u, r in rows.items()} == {"http://a/ b": "revisit", "http://a/s": "response", "http://b/": "response",
                                                           "http://b/s": "response", "dns:b": "resource"}
    assert rows["http://a/ b"].refers_to == rows["http://b/"].record_id and rows["http://a/ b"].payload is None
    payload = page.split(b"\r\n\r\n", 1)[1]
    for url in ("http://a/ b", "http://b/"):
        assert rows[url].payload_bytes == len(payload) and rows[url].payload_digest == hashlib.sha256(payload).hexdigest()
    assert bytes(rows["http://a/s"].payload) == short.split(b"\r\n\r\n", 1)[1] and rows["http://b/"].date == "2000-01-01T00:00:00Z"
