"""Tag toxic words in documents with a linear-chain conditional random field, and score documents by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.llm.text import Texts, Words, mix, normalised_words, sums_by_row, text_slices

PREFIXES = (4, 5)
SPAN_TYPE = "struct<start: bigint, end: bigint>"


def word_features(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words of some texts and a row of features for each: the word, and its first 4 and 5 bytes."""
    words, hashes = normalised_words(texts)
    features = np.empty((1 + len(PREFIXES), len(hashes)), np.uint64)
    features[0] = hashes
    lower = np.where((texts.data >= 65) & (texts.data < 91), texts.data + 32, texts.data)
    start = np.zeros(len(hashes), np.uint64)
    for k in range(max(PREFIXES)):
        at = np.minimum(words.starts + k, len(lower) - 1) if len(lower) else words.starts
        start = (start << np.uint64(8)) | np.where(words.starts + k < words.ends, lower[at], 0).astype(np.uint64)
        if k + 1 in PREFIXES:
            features[1 + PREFIXES.index(k + 1)] = mix(start + np.uint64(k << 56))
    return words, features


def chain_marginals(score: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: P(toxic) of each word, and expected moves between neighbours.

    ``score`` is each word's log weight for toxic against clean, ``first`` marks the first word of each
    chain, and ``moves[i, j]`` is the log weight of state ``j`` after ``i``.  All words form one long line,
    where a first word forgets what stood before it.  The line is folded into segments that advance
    together: first the product of each segment's 2x2 matrices, then the vectors within it.
    """
    n = len(score)
    length = max(1, int(np.sqrt(n)))
    width = -(-n // length)
    emit = np.ones((length * width, 2))
    emit[:n] = np.exp(np.stack((np.minimum(0, -score), np.minimum(0, score)), axis=1))
    reset = np.ones(length * width, bool)
    reset[:n] = first
    step = np.where(reset[:, None, None], 1.0, np.exp(moves)) * emit[:, None, :]
    step = np.ascontiguousarray(step.reshape(width, length, 2, 2).transpose(1, 2, 3, 0))

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=tuple(range(x.ndim - 1)))

    whole = step[0]
    for k in range(1, length):
        whole = scaled((whole[:, :, None] * step[k][None]).sum(axis=1))
    forward, backward = np.empty((length, 2, width)), np.empty((length, 2, width))
    ahead, behind = np.ones((2, width)), np.ones((2, width))
    for w in range(1, width):
        v = ahead[:, w - 1] @ whole[:, :, w - 1]
        ahead[:, w] = v / v.sum()
        v = whole[:, :, -w] @ behind[:, -w]
        behind[:, -w - 1] = v / v.sum()
    for k in range(length):
        ahead = forward[k] = scaled((ahead[:, None] * step[k]).sum(axis=0))
        backward[-k - 1] = behind
        behind = scaled((step[-k - 1] * behind[None]).sum(axis=1))
    forward, backward = (x.transpose(2, 0, 1).reshape(-1, 2)[:n] for x in (forward, backward))
    both = forward * backward
    inner = np.flatnonzero(~first)
    before, after = forward[inner - 1], emit[inner] * backward[inner]
    pairs = np.exp(moves) * ((before / ((before @ np.exp(moves)) * after).sum(axis=1)[:, None]).T @ after)
    return both[:, 1] / both.sum(axis=1), pairs


def first_words(words: Words) -> np.ndarray:
    first = np.zeros(len(words.starts), bool)
    first[words.rows[:-1][np.diff(words.rows) > 0]] = True
    return first


@dataclass
class ToxicityModel:
    """Weights of the features in ``vocabulary``, which is sorted; all others weigh nothing."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Each feature's place in the vocabulary, or the place after its end."""
        at = np.searchsorted(self.vocabulary, features)
        found = np.append(self.vocabulary, np.uint64(0))[at] == features
        return np.where(found & (at < len(self.vocabulary)), at, len(self.vocabulary))

    def word_scores(self, columns: np.ndarray) -> np.ndarray:
        return self.bias + np.append(self.weights, 0.0)[columns].sum(axis=0)

    def marginals(self, words: Words, features: np.ndarray) -> np.ndarray:
        score = self.word_scores(self.columns(features))
        return chain_marginals(score, first_words(words), self.moves)[0] if len(score) else np.zeros(0)

    def evidence(self, marginals: np.ndarray, words: Words) -> np.ndarray:
        """Log of the expected number of toxic words in each text, each weighed by its own certainty."""
        return np.log(np.maximum(sums_by_row(marginals**2, words.rows), 0) + 1e-4)

    def score(self, marginals: np.ndarray, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.evidence(marginals, words), -30, 30)))


def telling_features(words: Words, features: np.ndarray, toxic: np.ndarray, min_evidence: float, min_lift: float) -> np.ndarray:
    """Features, sorted, that are found mostly, and not by chance, in toxic texts."""
    names, which = np.unique(features, return_inverse=True)
    pairs = np.unique(which.reshape(features.shape) * len(toxic) + words.row_of_each())
    feature, doc = np.divmod(pairs, len(toxic))
    in_toxic = np.bincount(feature[toxic[doc]], minlength=len(names))
    in_clean = np.bincount(feature[~toxic[doc]], minlength=len(names))
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    lift = (in_toxic + 0.5) / (n_toxic + 1) * (n_clean + 1) / (in_clean + 0.5)
    share = n_toxic / len(toxic)
    ratio = 2 * sum(n * np.log(np.maximum(n, 1) / ((in_toxic + in_clean) * q)) for n, q in ((in_toxic, share), (in_clean, 1 - share)))
    return names[(ratio >= min_evidence) & (lift >= min_lift)]


def sample_features(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words and features of all texts of a sample together."""
    parts, rows, at = [], [np.zeros(1, np.int64)], 0
    for texts in text_slices(column):
        words, features = word_features(texts)
        parts.append((words.starts + at, words.ends + at, features))
        rows.append(words.rows[1:] + rows[-1][-1])
        at += len(texts.data)
    starts, ends, features = zip(*parts, strict=True)
    return Words(np.concatenate(starts), np.concatenate(ends), np.concatenate(rows)), np.concatenate(features, axis=1)


def fit_toxicity(labelled: pa.Table, rounds: int = 20, min_evidence: float = 25.0, min_lift: float = 8.0, decay: float = 1e-4) -> ToxicityModel:
    """Fit the field on texts with a label of 0 or 1.

    Word labels come from the texts' labels: a word of a toxic text is toxic if it or its beginning
    occurs in toxic texts ``min_lift`` times as often as in others, with a log-likelihood ratio of ``min_evidence``.
    Weights are then found by gradient steps on the likelihood of the word labels, and the scale of the score by a
    logistic fit on the texts' own labels.  Without texts of both labels every text scores one half or the common label.
    """
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -8.0, np.zeros((2, 2)))
    labelled = labelled.combine_chunks()
    labels = np.asarray(labelled["label"].to_numpy(), int) == 1
    if not len(labels) or labels.all() or not labels.any():
        model.slope, model.intercept = 0.0, 0.0 if not len(labels) else (4.0 if labels.all() else -4.0)
        return model
    text = labelled["text"].combine_chunks()
    words, features = sample_features(text)
    model.vocabulary = telling_features(words, features, labels, min_evidence, min_lift)
    model.weights = np.zeros(len(model.vocabulary))
    columns = model.columns(features)
    target = labels[words.row_of_each()] & (columns < len(model.weights)).any(axis=0)
    first = first_words(words)
    inner = np.flatnonzero(~first)
    seen = np.bincount(2 * target[inner - 1] + target[inner], minlength=4).reshape(2, 2)
    grown = [np.full(x, 1e-6) for x in (len(model.weights), (2, 2), 1)]
    for _ in range(rounds if len(first) else 0):
        toxic, moves = chain_marginals(model.word_scores(columns), first, model.moves)
        wrong = target - toxic
        slopes = [
            sum(np.bincount(c, wrong, len(model.weights) + 1) for c in columns)[:-1] - decay * len(labels) * model.weights,
            seen - moves,
            np.array([wrong.sum()]),
        ]
        for total, slope in zip(grown, slopes, strict=True):
            total += slope**2
        weights, moves, bias = (slope / np.sqrt(total) for total, slope in zip(grown, slopes, strict=True))
        model.weights = model.weights + weights
        model.moves = model.moves + 0.2 * moves
        model.bias += 0.2 * float(bias[0])
    x = np.stack((np.ones(len(labels)), model.evidence(model.marginals(words, features), words)))
    at = np.zeros(2)
    for _ in range(20):  # Newton steps, kept finite by a small penalty where the labels separate fully
        p = 1 / (1 + np.exp(-at @ x))
        at += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (labels - p) - 0.1 * at)
    model.intercept, model.slope = map(float, at)
    return model


def tag_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 for each document, and ``spans``, the character ranges of runs of toxic words.

    The score rises with the expected number of toxic words.  A null or empty text has no words and gets the score of that.  Rows with
    equal ids, or none, each have a row; other columns are ignored.  The model has a fixed size.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words, features = word_features(texts)
                marginals = shared.value.marginals(words, features)
                toxic = marginals >= 0.5
                first = first_words(words)
                begins = np.flatnonzero(toxic & (first | ~np.append(False, toxic[:-1])))
                ends = np.flatnonzero(toxic & np.append(first[1:] | ~toxic[1:], True))
                row = np.searchsorted(words.rows, begins, "right") - 1
                chars = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80))) if len(begins) else np.zeros(1, np.int64)
                base = chars[texts.offsets[row]]
                spans = pa.StructArray.from_arrays([pa.array(chars[words.starts[begins]] - base), pa.array(chars[words.ends[ends]] - base)], ["start", "end"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), spans)
                score = pa.array(shared.value.score(marginals, words))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first_row, len(texts)), score, lists], ["id", "score", "spans"])

    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(tag, f"id {id_type}, score double, spans array<{SPAN_TYPE}>").withColumnRenamed("id", id_col)


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """The score alone, as a function of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for texts in text_slices(column):
            words, features = word_features(texts)
            parts.append(shared.value.score(shared.value.marginals(words, features), words))
        return pa.array(np.concatenate(parts))

    return score
