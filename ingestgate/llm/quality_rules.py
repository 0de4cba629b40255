"""Keep documents that read like trusted ones: rules on counts, then a likelihood ratio of hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.samples import labelled_ids
from ingestgate.llm.statistics import text_statistics
from ingestgate.llm.text import Texts, sums_by_row, text_slices

BUCKETS = 1 << 16
NGRAM = 4
SMOOTHING = 0.5


def ngram_buckets(texts: Texts) -> np.ndarray:
    """The bucket of the four bytes from each position on; the last three of a text run into the next and do not count."""
    data = np.concatenate((texts.data, np.zeros(NGRAM - 1, np.uint8))).astype(np.uint32)
    n = len(texts.data)
    run = data[:n]
    for k in range(1, NGRAM):
        run = run | data[k : n + k] << np.uint32(8 * k)
    return (run * np.uint32(0x9E3779B1)) >> np.uint32(16)


def inner_ends(texts: Texts) -> np.ndarray:
    """Where each text's last full n-gram ends the list of its n-grams."""
    return np.maximum(texts.offsets[1:] - NGRAM + 1, texts.offsets[:-1])


def ngram_counts(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Counts per bucket over all documents, and over the trusted ones; ``trusted`` holds a bounded number of ids."""
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = marked.join(F.broadcast(trusted.select("id", F.lit(True).alias("trusted"))), "id", "left").select("text", "trusted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
            for texts in text_slices(batch["text"]):
                lengths = np.diff(texts.offsets)
                inside = np.ones(len(texts.data), bool)
                ends = inner_ends(texts)
                for k in range(NGRAM - 1):
                    at = ends + k
                    inside[at[at < texts.offsets[1:]]] = False
                buckets = ngram_buckets(texts)
                chosen = np.repeat(is_trusted[texts.first_row : texts.first_row + len(texts)], lengths)
                total[0] += np.bincount(buckets[inside], minlength=BUCKETS)
                total[1] += np.bincount(buckets[inside & chosen], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["bucket", "n", "n_trusted"])

    sums = marked.mapInArrow(count, "bucket bigint, n bigint, n_trusted bigint").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
    rows = sums.toArrow()
    result = np.zeros((2, BUCKETS), np.int64)
    result[:, rows["bucket"].to_numpy()] = rows["n"].to_numpy(), rows["n_trusted"].to_numpy()
    return result


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Log probability of each bucket among trusted documents against all."""
    shares = (counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + SMOOTHING * counts.shape[1])
    return np.log(shares[1] / shares[0])


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_trusted: int = 10_000,
    threshold: float = -0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Statistics, ``base_failed``, ``log_ratio`` and ``kept`` of every document.

    Documents with fewer than ``min_words`` words, or more than ``max_repeated`` of them in repeated runs
    of three, fail.  Others are kept if their n-grams are likely enough among trusted documents against all:
    the mean log ratio per n-gram is at least ``threshold``, the same for every document.
    All documents count for the corpus; up to ``max_trusted`` with label 1 for the trusted ones.
    Null and empty texts have no words and fail.  Without trusted documents all ratios are zero.
    Rows with equal ids each have a row; other columns are ignored.
    """
    trusted = labelled_ids(labels.where(F.col(label_col) == 1), max_trusted, id_col, label_col).select("id").distinct()
    counts = ngram_counts(docs, trusted, id_col, text_col)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratio(counts) if counts[1].any() else np.zeros(BUCKETS))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = text_statistics(texts)
                ends = inner_ends(texts)
                spans = np.stack((texts.offsets[:-1], ends), axis=1).ravel()
                sums = sums_by_row(ratios.value[ngram_buckets(texts)], spans)[::2]
                mean = sums / np.maximum(ends - texts.offsets[:-1], 1)
                failed = (found["n_words"] < min_words) | (found["n_repeat_words"] > max_repeated * found["n_words"])
                columns = [pa.array(found[n].astype(np.int64)) for n in names] + [pa.array(failed), pa.array(mean), pa.array(~failed & (mean >= threshold))]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first_row, len(texts)), *columns], ["id", *names, "base_failed", "log_ratio", "kept"])

    fields = ", ".join(f"{n} bigint" for n in names)
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, {fields}, base_failed boolean, log_ratio double, kept boolean"
    return chosen.mapInArrow(judge, schema).withColumnRenamed("id", id_col)
