import hashlib
import re

import numpy as np
import pytest

from ingestgate.llm.queries import run_report
from ingestgate.llm.repeated_runs import find_repeated_runs, periodic_runs


def brute_runs(words, min_repeats=4, min_words=6):
    """Every period tried at every place; a stretch that a shorter period explains is left out."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(min_words, min_repeats * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def brute_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_texts(rng, n):
    """Words of a few letters, with loops of loops in between."""
    texts = []
    for _ in range(n):
        words = []
        while len(words) < rng.integers(0, 120):
            unit = [str(w) for w in rng.integers(0, rng.integers(1, 5), rng.integers(1, 9))]
            words += unit * int(rng.integers(1, 8)) if rng.random() < 0.7 else unit
            if rng.random() < 0.2:
                words = words * int(rng.integers(1, 6))
        texts.append(words[:700])
    return texts


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (3, 6), (5, 20)])
def test_runs_match_a_scan_of_all_periods(min_repeats, min_words):
    texts = random_texts(np.random.default_rng(min_repeats), 400)
    words = np.array([int(w) + 1 for text in texts for w in text], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.searchsorted(rows, np.arange(len(texts)))
    start, length, period = periodic_runs(words, rows, min_repeats, min_words)
    found = [[] for _ in texts]
    for s, n, p in zip(start.tolist(), length.tolist(), period.tolist()):
        found[rows[s]].append((s - int(first[rows[s]]), n, p))
    assert found == [brute_runs(t, min_repeats, min_words) for t in texts]
    assert sum(map(len, found)) > 300


def test_two_repeats_are_refused():
    with pytest.raises(ValueError, match="three repeats"):
        periodic_runs(np.zeros(0, np.uint64), np.zeros(0, np.int64), min_repeats=2)


def test_runs_and_collapsed_texts_of_documents(spark, odd_texts):
    texts = [*odd_texts, *(" ".join(t) for t in random_texts(np.random.default_rng(1), 60)), "été\x0b" * 9 + " fin", "a b " * 4 + "a"]
    rows = [(i % 50 or None, t, i) for i, t in enumerate(texts)]  # some ids repeat, some are missing
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = find_repeated_runs(docs).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        expected.append((doc_id, runs, brute_collapse(words, runs)))
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got), key=repr) == sorted(expected, key=repr)


def test_report_of_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "y " + "c " * 10), (2, "no loops here"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert tuple(got[1])[:6] == (1, 2, 1, 10, 2, 5000)  # of two runs with ten words, the first
    assert got[1]["runs_sha256"] == hashlib.sha256(b"1,10,2\n12,10,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"x a b y c").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2]) == (2, 0, None, None, None, None, nothing, hashlib.sha256(b"no loops here").hexdigest())
    assert tuple(got[3]) == (3, 0, None, None, None, None, nothing, nothing)


def test_no_documents(spark):
    assert find_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
