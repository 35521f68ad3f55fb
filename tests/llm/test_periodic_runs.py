"""Periodic runs against a search of all periods. All texts are made up for the test."""

import random

import numpy as np

from epiframe.llm import periodic_runs


def _all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def _row(pick, size, letters):
    """Words in which blocks repeat, also inside of repeated blocks."""
    row = []
    while len(row) < size:
        block = [pick.randrange(letters) for _ in range(pick.randint(1, 7))]
        row += (block * pick.randint(1, 12))[: pick.randint(1, 70)]
        if pick.random() < 0.4:
            row *= 2
    return row[:size]


def test_runs_equal_a_search_of_all_periods():
    pick, hashes = random.Random(3), np.random.default_rng(0).integers(1, 2**63, 5).astype(np.uint64)
    for _ in range(1500):
        row = _row(pick, pick.randint(1, 120), pick.randint(1, 4))
        for least, scale in ((2, 4), (4, 8)):
            assert periodic_runs.find_runs(hashes[row], len(row), least, scale) == _all_runs(row, least)


def test_documents_keep_the_first_period(spark):
    pick = random.Random(5)
    texts = [None, "", " \n ", "a b", "a " * 12, "a " * 11, "x " + "a b c " * 4 + "y", " ".join(f"w{k % 700}" for k in range(2500))]
    texts += ["  ".join(f"w{k}" for k in _row(pick, pick.choice([40, 300, 1500]), 4)) for _ in range(40)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(k, text, "own", 3) for k, text in enumerate(texts)], "doc_id long, text string, runs string, start int")
    for row, text in zip(periodic_runs.without_periodic_runs(docs).orderBy("doc_id").collect(), texts):
        words = (text or "").split()
        runs = _all_runs(words, 12)
        assert [tuple(run) for run in row.runs] == [(start, end - start, period) for start, end, period in runs]
        dropped = {k for start, end, period in runs for k in range(start + period, end)}
        assert row.text == " ".join(word for k, word in enumerate(words) if k not in dropped)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 13 + "b c " * 7), (2, "plain"), (None, None)], "doc_id long, text string")
    found = {row.doc_id: tuple(row)[1:6] for row in periodic_runs.run_report(docs).collect()}
    assert found == {1: (2, 13, 14, 2, 7000), 2: (0, None, None, None, None), None: (0, None, None, None, None)}
    assert periodic_runs.run_report(docs.limit(0)).collect() == []
