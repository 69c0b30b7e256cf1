import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ordertide.llm import resampling
from ordertide.llm.resampling import BUCKETS, radix_ranks, resample

UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    return len(words), [crc32(x.encode()) % BUCKETS for x in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def expected(docs, target, percent, least_words):
    met = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus, aim = (Counter(bucket for buckets in side for bucket in buckets) for side in ([x[2] for x in met], [features(text)[1] for text in target]))
    gain = lambda b: floor(1000 * log((aim[b] + 1) * (corpus.total() + BUCKETS) / ((corpus[b] + 1) * (aim.total() + BUCKETS))))
    rows, lot = {}, []
    for doc_id, n_words, buckets in met:
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        drawn = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((drawn + 0.5) / 2**32)))
        rows[doc_id] = [len(buckets), weight, score, None]
        if n_words >= least_words:
            lot.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(lot)[: len(lot) * percent // 100]):
        rows[doc_id][3] = rank + 1
    return rows


def test_equals_a_plain_draw(spark):
    long_word = "é" * 50
    docs = [(i * 3, f"Common {'Target-text' if i % 4 == 0 else 'other9'} {'words ' * (i % 30)}{long_word}") for i in range(300)] + [(1, None), (2, ""), (4, "!?"), (5, "One")]
    target = ["target text words", None, f"text {long_word}"]
    got = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(x,) for x in target], "text string"), 30, 5).collect()
    assert {row.doc_id: list(row[1:]) for row in got} == expected(docs, target, 30, 5)


def test_odd_documents_and_empty_tables(spark, odd_docs):
    got = resample(odd_docs, odd_docs, 100, 10).collect()
    assert sorted(row["rank"] for row in got if row["rank"]) == list(range(1, 1 + sum(row.n_features >= 19 and row.doc_id is not None for row in got)))
    assert len(got) == odd_docs.count()
    assert all(row.score is None and row["rank"] is None for row in got if row.doc_id is None)
    assert resample(odd_docs.limit(0), odd_docs).count() == 0
    assert resample(odd_docs, odd_docs.limit(0)).count() == len(got)


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_radix_ranks_of_any_integers(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    edge = [-(2**63), 2**63 - 1, -1, 0, 1, 65_535, 65_536]
    rows = [(a, b) for a in edge for b in edge] + [(0, i * 7919 % 1000) for i in range(100)]
    ranked = radix_ranks(spark.createDataFrame(rows, "a long, b long").repartition(3), ["a", "b"])
    assert [(row.a, row.b) for row in ranked.orderBy("place").collect()] == sorted(rows)
    assert [row.place for row in ranked.select(F.col("place")).orderBy("place").collect()] == list(range(len(rows)))
    assert radix_ranks(spark.createDataFrame([(3, 3)] * 5, "a long, b long"), ["a", "b"]).agg(F.sum("place")).first()[0] == 10
