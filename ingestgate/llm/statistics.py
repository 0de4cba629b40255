"""Counts over the words, characters and lines of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.text import SPACE_TABLE, Texts, Words, byte_set, find_words, hash_runs, mix, sums_by_row, text_slices

SYMBOLS = byte_set(b"#*$%&|<>")
CLASSES = {
    "n_upper": byte_set(bytes(range(65, 91))),
    "n_digits": byte_set(bytes(range(48, 58))),
    "n_punctuation": byte_set(b".,;:!?'\"()-"),
    "n_exclamations": byte_set(b"!"),
}


def in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    if not len(texts.data):
        return np.zeros(len(texts), np.int64)
    begins = np.zeros(len(texts.data) + 1, bool)
    begins[1:] = texts.data == 10
    begins[texts.offsets] = True
    lines = np.flatnonzero(begins[:-1])
    hashes = hash_runs(texts.data, lines, byte_set(b"\n"))
    filled = np.diff(np.append(np.searchsorted(words.starts, lines), len(words.starts))) > 0
    row = np.searchsorted(texts.offsets, lines[filled], "right") - 1
    _, first = np.unique(in_row(hashes[filled], row), return_index=True)
    return np.bincount(row, minlength=len(texts)) - np.bincount(row[first], minlength=len(texts))


def words_in_repeats(hashes: np.ndarray, words: Words, window: int = 3) -> np.ndarray:
    """Words in runs of ``window`` words that their text has more than once, the first included, per text."""
    row = words.row_of_each()
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(len(words.rows) - 1, np.int64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = mix(runs + hashes[k : n + k])
    inside = np.flatnonzero(row[:n] == row[window - 1 :])
    _, which, counts = np.unique(in_row(runs[inside], row[inside]), return_inverse=True, return_counts=True)
    repeated = inside[counts[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for k in range(window):
        covered[repeated + k] = True
    return sums_by_row(covered, words.rows)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """One array per statistic, with a value for each text."""
    words = find_words(texts)
    hashes = hash_runs(texts.data, words.starts, SPACE_TABLE)
    character = (texts.data & 0xC0) != 0x80
    row = words.row_of_each()
    _, first = np.unique(in_row(hashes, row), return_index=True)
    counted = {name: sums_by_row(members[texts.data], texts.offsets) for name, members in {"n_symbols": SYMBOLS, **CLASSES}.items()}
    return {
        "n_words": np.diff(words.rows),
        "word_chars": sums_by_row(character & ~SPACE_TABLE[texts.data], texts.offsets),
        "n_dup_lines": repeated_lines(texts, words),
        "n_repeat_words": words_in_repeats(hashes, words),
        "n_distinct_words": np.bincount(row[first], minlength=len(texts)),
        **counted,
    }


STATISTICS = list(text_statistics(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64), 0)))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and all statistics of each row; a null text is an empty one, other columns are ignored."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = [pa.array(v.astype(np.int64)) for v in text_statistics(texts).values()]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first_row, len(texts)), *found], ["id", *STATISTICS])

    fields = ", ".join(f"{name} bigint" for name in STATISTICS)
    return chosen.mapInArrow(count, f"id {chosen.schema['id'].dataType.simpleString()}, {fields}").withColumnRenamed("id", id_col)
