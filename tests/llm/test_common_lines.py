"""Dropping shared lines, against plain counting. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np

from epiframe.llm import common_lines

DOCS = "doc_id long, text string, slice long, common string, n_lines int"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def _expected(texts, least_documents, least_chars):
    keys = Counter(key for text in texts for key in {_key(line) for line in (text or "").split("\n")} if len(key) >= least_chars)
    kept = [[line for line in (text or "").split("\n") if keys[_key(line)] < least_documents] for text in texts]
    return [("\n".join(own), len((text or "").split("\n")), len((text or "").split("\n")) - len(own)) for own, text in zip(kept, texts)]


def test_common_lines_equal_plain_counting(spark, monkeypatch):
    pick, lines = random.Random(2), [f"Line {k} é" for k in range(60)]
    odd = [None, "", "\n", " \n\t\n", "shared notice\r", "\vSHARED notice ", "É\né", "shared notice\n" * 3000, "x" * 100_000]
    texts = odd + ["\n".join([*pick.sample(lines, pick.randrange(9)), " Shared Notice"]) for _ in range(900)] + ["the same text\nSHARED NOTICE"] * 40
    docs = spark.createDataFrame([(k, text, 7, "own", 1) for k, text in enumerate(texts)], DOCS)
    monkeypatch.setattr(common_lines, "SHARD_LINES", 50)
    for least_documents, least_chars in ((10, 1), (100, 9)):
        found = common_lines.without_common_lines(docs, least_documents, least_chars).orderBy("doc_id").collect()
        assert [tuple(row)[1:] for row in found] == _expected(texts, least_documents, least_chars)


def test_rows_may_repeat_and_lack_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb")] * 2 + [(1, "a\nc")] * 2, "doc_id long, text string")
    found = common_lines.without_common_lines(docs, least_documents=4).collect()
    assert sorted((row.doc_id or 0, row.text, row.n_dropped) for row in found) == [(0, "b", 1)] * 2 + [(1, "c", 1)] * 2
    assert common_lines.without_common_lines(docs.limit(0)).collect() == []


def test_the_hash_is_perfect_minimal_and_knows_strangers():
    lines = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype("<u8")
    lines[100:200, 0] = lines[0, 0]  # equal in their first half only
    levels = common_lines.perfect_hash(lines[:4000])
    places = common_lines.LineCounts(levels).places(lines[:4000])
    assert sorted(places) == list(range(4000))
    fingerprints, counts = np.empty(4000, "<u4"), np.empty(4000, "<u2")
    fingerprints[places], counts[places] = lines[:4000, 1] >> np.uint64(32), np.arange(4000) + 1
    index = common_lines.LineCounts(levels, fingerprints.tobytes(), counts.tobytes())
    assert index.documents(lines).tolist() == [*range(1, 4001), *[0] * 1000]
