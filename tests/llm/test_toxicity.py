from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ingestgate.llm.samples import labelled_texts
from ingestgate.llm.toxicity import chain_marginals, fit_toxicity, sample_features, tag_toxicity


@pytest.mark.parametrize("lengths", [[1], [7], [1, 3, 2], [4, 1, 1, 6]])
def test_marginals_match_a_sum_over_all_taggings(lengths):
    rng = np.random.default_rng(len(lengths))
    score, moves = rng.normal(0, 3, sum(lengths)), rng.normal(0, 2, (2, 2))
    first = np.zeros(sum(lengths), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    toxic, pairs = chain_marginals(score, first, moves)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, sums, pair_sums = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in product((0, 1), repeat=n):
            weight = np.exp(score[at : at + n] @ tags + sum(moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total += weight
            sums += weight * np.array(tags)
            for a, b in zip(tags, tags[1:], strict=False):
                pair_sums[a, b] += weight
        expected += list(sums / total)
        expected_pairs += pair_sums / total
        at += n
    assert np.allclose(toxic, expected)
    assert np.allclose(pairs, expected_pairs)


def invented_documents(n, seed):
    """Random words; every third text also has words that are made up as toxic for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = [f"w{k}x" for k in rng.integers(0, 500, 60)]
        if i % 3 == 0:
            for bad in rng.choice(["Blorgful", "zanky", "quimpest"], 3):
                words[rng.integers(60)] = bad
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_texts_and_their_spans(spark):
    rows = invented_documents(600, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(labelled_texts(docs.drop("label"), docs.where("doc_id < 400"), "label", 100))
    tagged = {r.doc_id: r for r in tag_toxicity(docs, model).collect()}
    assert len(tagged) == 600
    for doc_id, text, label in rows[400:]:
        row = tagged[doc_id]
        assert (row.score >= 0.5) == (label == 1)
        found = {w for s in row.spans for w in text[s.start : s.end].split()}
        assert found == {w for w in text.split() if not w.startswith("w")}


def test_odd_texts_have_a_score(spark, odd_texts):
    learned = fit_toxicity(pa.table({"text": [r[1] for r in invented_documents(90, 2)], "label": [r[2] for r in invented_documents(90, 2)]}))
    nothing = fit_toxicity(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))
    docs = spark.createDataFrame([(i, t, 0.5, "a") for i, t in enumerate(odd_texts)], "doc_id long, text string, score double, spans string")
    for model in (learned, nothing):
        rows = tag_toxicity(docs, model).collect()
        assert len(rows) == len(odd_texts)
        assert all(0 <= r.score <= 1 and not r.spans for r in rows)
        assert tag_toxicity(docs.limit(0), model).collect() == []


def test_score_matches_a_sum_over_all_taggings(spark):
    rows = invented_documents(300, 3)
    model = fit_toxicity(pa.table({"text": [r[1] for r in rows], "label": [r[2] for r in rows]}))
    texts = ["w1x", "w1x zanky w2x Blorgful", "zanky quimpest zanky w3x w4x w5x", "", "Blorgful"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in tag_toxicity(docs, model).collect():
        words = texts[r.doc_id].split()
        alone = [float(model.word_scores(model.columns(sample_features(pa.array([w]))[1]))[0]) for w in words]
        total, toxic = 0.0, np.zeros(len(words))
        for tags in product((0, 1), repeat=len(words)):
            weight = np.exp(np.dot(alone, tags) + sum(model.moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total += weight
            toxic += weight * np.array(tags)
        evidence = np.log(((toxic / total) ** 2).sum() + 1e-4)
        assert np.isclose(r.score, 1 / (1 + np.exp(-(model.intercept + model.slope * evidence))))
