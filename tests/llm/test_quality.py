import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ingestgate.llm.quality_rules import BUCKETS, SMOOTHING, apply_quality_rules
from ingestgate.llm.rule_ensemble import score_quality
from ingestgate.llm.statistics import text_statistics
from ingestgate.llm.text import text_slices


def brute(text):
    text = text or ""
    words = [m for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    plain = [m[0] for m in words]
    windows = Counter(tuple(plain[i : i + 3]) for i in range(len(plain) - 2))
    covered = {i + k for i in range(len(plain) - 2) if windows[tuple(plain[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(plain),
        "word_chars": sum(map(len, plain)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_distinct_words": len(set(plain)),
        "n_upper": len(re.findall("[A-Z]", text)),
    }


def test_statistics_match_a_plain_count(odd_texts):
    rng = np.random.default_rng(6)
    texts = odd_texts + ["a b c a b c", "a b\nc a b\nc a b", "x\nx\n x\n\n\nx", "a\n", "\na", "é #<>é\x0bé"]
    texts += ["".join(rng.choice(list("ab é\n\t#"), rng.integers(60))) for _ in range(500)]
    for size in (1 << 22, 200):
        found = [text_statistics(part) for part in text_slices(pa.array(texts, pa.string()), size)]
        for name in brute(""):
            got = np.concatenate([f[name] for f in found]).tolist()
            assert got == [brute(t)[name] for t in texts], name


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean texts and two kinds of junk, all made up for the test."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        words = [f"{a}{b}" for a, b in rng.choice(["lo", "re", "mi", "ta", "ve", "sun"], (80, 2))]
        if i % 4 == 0:
            words = [w + "$%#" for w in words] if i % 8 else [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(i % 4 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)


def test_rules_keep_what_reads_like_trusted_texts(spark, labelled, odd_texts):
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    docs = labelled.drop("quality").union(extra).selectExpr("*", "1 as kept", "'a' as trusted")
    rows = {r.doc_id: r for r in apply_quality_rules(docs, labelled.where("doc_id < 300")).collect()}
    assert len(rows) == 600 + len(odd_texts)
    assert [rows[i].kept for i in range(600)] == [i % 4 > 0 for i in range(600)]
    for i, text in enumerate(odd_texts):
        expected = brute(text)
        failed = expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"]
        assert rows[1000 + i].base_failed == failed
        assert not (failed and rows[1000 + i].kept)


def test_rules_without_documents_or_labels(spark, labelled):
    assert apply_quality_rules(labelled.limit(0), labelled).collect() == []
    assert all(r.log_ratio == 0 for r in apply_quality_rules(labelled, labelled.limit(0)).collect())


def test_rule_ensemble_on_held_out_texts(spark, labelled, odd_texts):
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    scored, rules = score_quality(labelled.drop("quality").union(extra), labelled.where("doc_id < 300"))
    rows = {r.doc_id: r for r in scored.collect()}
    assert len(rows) == 600 + len(odd_texts)
    assert all((rows[i].score >= 0.5) == (i % 4 > 0) for i in range(300, 600))
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert 0 < len(rules.weights) < 60
    assert "if" in str(rules)


def test_rule_ensemble_without_labels(spark, labelled):
    scored, rules = score_quality(labelled, labelled.limit(0))
    assert not rules.weights
    assert {r.score for r in scored.select("score").distinct().collect()} == {0.5}
    assert score_quality(labelled.limit(0), labelled)[0].collect() == []


def test_log_ratio_matches_a_plain_count(spark, labelled, odd_texts):
    texts = {r.doc_id: r.text for r in labelled.where("doc_id < 60").collect()} | {1000 + i: t for i, t in enumerate(odd_texts)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)

    def buckets(text):
        data = (text or "").encode()
        return [(int.from_bytes(data[i : i + 4], "little") * 0x9E3779B1 & 0xFFFFFFFF) >> 16 for i in range(len(data) - 3)]

    trusted = {r.doc_id for r in labelled.where("quality = 1 and doc_id < 60").collect()}
    everything = Counter(b for t in texts.values() for b in buckets(t))
    good = Counter(b for i in trusted for b in buckets(texts[i]))

    def share(counts, bucket):
        return (counts[bucket] + SMOOTHING) / (counts.total() + SMOOTHING * BUCKETS)

    for r in apply_quality_rules(docs, labelled.where("doc_id < 60")).collect():
        found = buckets(texts[r.doc_id])
        mean = sum(np.log(share(good, b) / share(everything, b)) for b in found) / max(len(found), 1)
        assert np.isclose(r.log_ratio, mean)
        assert r.kept == (not r.base_failed and r.log_ratio >= -0.5)


def test_score_column_matches_the_rules_read_one_by_one(labelled):
    scored, rules = score_quality(labelled.drop("quality"), labelled.where("doc_id < 300"))
    for r in scored.collect():
        odds = rules.intercept
        for rule, weight in rules.weights.items():
            odds += weight * all(r[name] <= at if sign == "<=" else r[name] > at for name, sign, at in rule)
        assert np.isclose(r.score, 1 / (1 + np.exp(-odds)))
