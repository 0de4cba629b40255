import re

import numpy as np
import pytest

from ingestgate.llm import decontamination
from ingestgate.llm.decontamination import find_benchmark_passages, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    words, hit, occurring = words_of(text), set(), set()
    for item, passage in items:
        parts = words_of(passage)
        for k in range(max(1, len(parts) - window + 1)) if parts else ():
            wanted = parts[k : k + window]
            for i in range(len(words) - len(wanted) + 1):
                if words[i : i + len(wanted)] == wanted:
                    hit |= set(range(i, i + len(wanted)))
                    occurring.add(str(item))
    return len(words), len(hit), occurring


ITEMS = [(1, "Alpha beta, gamma delta epsilon!"), (2, "beta gamma Delta"), (3, "é ü"), (4, None), (5, "..."), (6, "Alpha beta, gamma delta epsilon!")]


@pytest.mark.parametrize("block_words", [200_000, 4])
def test_matches_a_search_word_by_word(spark, odd_texts, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    texts = odd_texts + [
        "x ALPHA-beta gamma delta epsilon y alpha beta gamma",
        "É é  ü; beta gamma delta epsilon beta gamma delta",
        "alpha beta",
        "gamma delta",
        "ü é ü",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_benchmark_passages(docs, benchmark, window=3).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        n_words, n_hit, occurring = brute(text, ITEMS, 3)
        assert (row.n_words, row.n_hit, {s.item for s in row.spans}) == (n_words, n_hit, occurring)
        for span in row.spans:
            assert words_of(text[span.start : span.end]) == words_of(text)[span.first_word : span.end_word]


def test_share_of_words(spark):
    rows = spark.createDataFrame([(0, 0), (20, 1), (21, 1), (40, 2), (100, 0)], "n_words long, n_hit long")
    assert [r[0] for r in rows.select(is_contaminated(0.05)).collect()] == [False, True, False, True, False]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, benchmark).collect()] == [(1, 2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []


def test_a_large_benchmark_is_refused_and_automata_are_built_once(spark, monkeypatch):
    benchmark = spark.createDataFrame([(str(i), f"made up item {i} of the benchmark") for i in range(40)], "item_id string, text string")
    docs = spark.createDataFrame([(i, f"it has made up item {i} of the benchmark in it") for i in range(40)], "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)
    for kept in (100, 2):
        monkeypatch.setattr(decontamination, "KEPT_AUTOMATA", kept)
        assert [r.n_hit for r in find_benchmark_passages(docs, benchmark).collect()] == [7] * 40
    built = []
    monkeypatch.setattr(decontamination.Passages, "automaton", lambda self, window: built.append(window))
    for block in (0, 1, 0, 1):
        decontamination.kept_automaton("run", block, decontamination.Passages(np.zeros(0, np.uint64), []), 13)
    assert len(built) == 2
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        find_benchmark_passages(docs, benchmark)
