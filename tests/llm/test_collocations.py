import re
from collections import Counter

import numpy as np
import pytest

from ingestgate.llm import collocations as mined
from ingestgate.llm.collocations import collocations, phrase_counts


def brute_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for n in range(1, max_words + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", " ".join(words[i : i + n])] += 1
    return counts


def brute_collocations(rows, max_words, min_count, top):
    counts = brute_counts(rows, max_words)
    frequent = {k: a for k, a in counts.items() if " " in k[1] and a >= min_count}
    ranked = {}
    for (lang, phrase), a in frequent.items():
        if any(o == lang and f" {phrase} " in f" {longer} " and longer != phrase and b >= a for (o, longer), b in frequent.items()):
            continue
        words, n = phrase.split(" "), counts[lang, ""]
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        ranked.setdefault(lang, []).append((-score, -a, phrase.encode(), (phrase, a, left, right, n, score)))
    return [(lang, i + 1, *row[-1]) for lang, found in sorted(ranked.items()) for i, row in enumerate(sorted(found)[:top])]


def made_up_rows(n):
    """Few words, so that phrases repeat; with punctuation, line ends, capitals, and texts without a language."""
    rng = np.random.default_rng(2)
    words = np.array(["the", "The", "of", "new", "york", "times", "été", "a", "b", "c", "it's", "漢字"])
    gaps = np.array([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "!"])
    rows = [("en", None), ("fr", ""), (None, " .. \n"), ("en", "rare " * 3), ("en", "new york times " * 300)]
    for i in range(n):
        picked = rng.choice(words, rng.integers(1, 60), p=np.array([6, 1, 4, 3, 3, 3, 2, 2, 2, 2, 1, 1]) / 30)
        text = "".join(w + g for w, g in zip(picked, rng.choice(gaps, len(picked)), strict=True))
        rows.append((["en", "en", "de", None][i % 4], text.replace("new", "new york") if i % 3 else text))
    return rows


@pytest.mark.parametrize("group_rows", [40, 1_000_000])
def test_phrases_match_a_count_of_all(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mined, "GROUP_ROWS", group_rows)  # the smaller needs prefixes of several words
    rows = made_up_rows(300)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    counted = {(r["lang"], r["phrase"]): r["n"] for r in phrase_counts(docs, max_words=4, min_count=6).collect()}
    assert counted == {k: n for k, n in brute_counts(rows, 4).items() if n >= 6 or (k[1] == "" and n)}
    got = [tuple(r) for r in collocations(docs, max_words=4, min_count=6, top=50).orderBy("lang", "rank").collect()]
    assert got == brute_collocations(rows, 4, 6, 50)
    assert len(got) == 150


def test_scores_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "", 3 * 10**12), ("en", "a", 4 * 10**9), ("en", "b", 5 * 10**9), ("en", "a b", 3 * 10**9)]
    monkeypatch.setattr(mined, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n long"))
    got = collocations(spark.range(0)).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", 3 * 10**9, 4 * 10**9, 5 * 10**9, 3 * 10**12, 1000 * 3 * 3 * 10**21 // (20 * 10**18))]


def test_no_documents_and_no_frequent_phrase(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "only once")], "lang string, text string")).count() == 0
