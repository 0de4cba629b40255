"""Find passages of benchmark questions and answers in training documents."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.text import Texts, Words, normalised_words, sums_by_row, text_slices

# In an automaton each benchmark word is one character from here on; this one stands for all other words.
OTHER_WORD = 0xE000
BLOCK_WORDS = 200_000
# Automata that a worker keeps, at up to 150 MB each; those of a larger benchmark are built anew for each portion of text.
KEPT_AUTOMATA = 4
PORTION_BYTES = 32 << 20
# Benchmark text that the driver and every worker can hold.
MAX_BENCHMARK_BYTES = 1 << 30
SPAN_TYPE = "struct<item: string, first_word: bigint, end_word: bigint, start: bigint, end: bigint>"


_automata: dict[tuple, tuple] = {}


@dataclass
class Passages:
    """Some benchmark items: the hashes of their words, sorted, and each item as a string of one character per word."""

    vocabulary: np.ndarray
    items: list[tuple[str, str]]

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + OTHER_WORD + 1, OTHER_WORD).astype("<u4")

    def automaton(self, window: int) -> tuple[ahocorasick.Automaton, list[tuple[int, list[int]]]]:
        """An automaton of all windows, and for each its length and the items that have it."""
        owners = defaultdict(set)
        for i, (_, words) in enumerate(self.items):
            for k in range(max(1, len(words) - window + 1)):
                owners[words[k : k + window]].add(i)
        found = ahocorasick.Automaton()
        for k, passage in enumerate(owners):
            found.add_word(passage, k)
        found.make_automaton()
        return found, [(len(passage), sorted(items)) for passage, items in owners.items()]


def kept_automaton(run: str, block: int, passages: Passages, window: int) -> tuple:
    """The automaton of one block of a run's benchmark; a worker keeps a few from task to task."""
    name = (run, block, window)
    if name not in _automata:
        while len(_automata) >= KEPT_AUTOMATA:
            del _automata[next(iter(_automata))]
        _automata[name] = passages.automaton(window)
    return _automata[name]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches in runs of about ``PORTION_BYTES``."""
    gathered: list[pa.RecordBatch] = []
    for batch in batches:
        gathered.append(batch)
        if sum(b.nbytes for b in gathered) >= PORTION_BYTES:
            yield gathered
            gathered = []
    if gathered:
        yield gathered


def benchmark_passages(benchmark: DataFrame, item_col: str, text_col: str) -> list[Passages]:
    """The items that have words, in blocks of about ``BLOCK_WORDS`` words."""
    size = benchmark.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"a benchmark of {size} bytes is too large to send to all workers; search for it in parts")
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")).toArrow().combine_chunks()
    blocks: list[Passages] = []
    pending: list[tuple[str, np.ndarray]] = []
    size = 0

    def close() -> None:
        if pending:
            passages = Passages(np.unique(np.concatenate([h for _, h in pending])), [])
            passages.items = [(item, passages.encode(h).tobytes().decode("utf-32-le")) for item, h in pending]
            blocks.append(passages)
            pending.clear()

    for batch in rows.to_batches():
        names = batch["item"].to_pylist()
        for texts in text_slices(batch["text"]):
            words, hashes = normalised_words(texts)
            for i, (a, b) in enumerate(zip(words.rows, words.rows[1:], strict=False)):
                if b > a:
                    pending.append((names[texts.first_row + i] or "", hashes[a:b]))
                    size += b - a
                if size >= BLOCK_WORDS:
                    close()
                    size = 0
    close()
    return blocks


def occurrences(passages: Passages, matcher, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Rows of (text, item, first word, end word), overlapping windows of an item joined; words count from the slice's first."""
    automaton, windows = matcher
    n_rows = len(words.rows) - 1
    # A word that matches nothing stands between texts, so no window spans two.
    line = np.insert(passages.encode(hashes), words.rows[1:-1], OTHER_WORD).tobytes().decode("utf-32-le")
    found = [(end, end + 1 - windows[k][0], item) for end, k in automaton.iter(line) for item in windows[k][1]]
    if not found:
        return np.zeros((0, 4), np.int64)
    end, start, item = np.array(found, np.int64).T
    row = np.searchsorted(words.rows[1:-1] + np.arange(1, n_rows), start, "right")
    spans = np.stack((row, item, start - row, end + 1 - row), axis=1)
    spans = spans[np.lexsort((spans[:, 2], item, row))]
    fresh = np.ones(len(spans), bool)
    fresh[1:] = (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] != spans[:-1, 1]) | (spans[1:, 2] > spans[:-1, 3])
    joined = spans[fresh]
    joined[:, 3] = spans[np.append(np.flatnonzero(fresh)[1:], len(spans)) - 1, 3]
    return joined


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """For each document its words, how many lie in benchmark passages, and where those are.

    A passage is ``window`` consecutive words of an item, or all of a shorter item.  One scan of a text
    finds all of them.  Columns: the id, ``n_words``, ``n_hit``, and ``spans`` of item, word range and
    character range in the original text, where touching passages of an item are one span.
    The benchmark is held by every worker at a few bytes a word, up to ``MAX_BENCHMARK_BYTES`` of text; more raises an error.  It has an
    automaton for every ``BLOCK_WORDS`` words, which a worker builds once, or once for each ``PORTION_BYTES`` of text if there are more than ``KEPT_AUTOMATA``.
    Null and empty texts have no words; items without words occur nowhere; a null item id reads as an
    empty one.  Repeated rows are documents of their own.  Other columns are ignored.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = docs.sparkSession.sparkContext.broadcast(benchmark_passages(benchmark, item_col, item_text_col))

    run = uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        several = len(blocks.value) > KEPT_AUTOMATA
        for portion in portions(batches) if several else ([batch] for batch in batches):
            parts = [(batch, texts, *normalised_words(texts)) for batch in portion for texts in text_slices(batch["text"])]
            found: list[list[tuple[Passages, np.ndarray]]] = [[] for _ in parts]
            for block, passages in enumerate(blocks.value):
                matcher = kept_automaton(run, block, passages, window)
                for spans, (_, _, words, hashes) in zip(found, parts, strict=True):
                    spans.append((passages, occurrences(passages, matcher, words, hashes)))
            for spans, (batch, texts, words, _) in zip(found, parts, strict=True):
                yield described(batch["id"].slice(texts.first_row, len(texts)), texts, words, spans)

    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(scan, f"id {id_type}, n_words bigint, n_hit bigint, spans array<{SPAN_TYPE}>").withColumnRenamed("id", id_col)


def described(ids: pa.Array, texts: Texts, words: Words, found: list[tuple[Passages, np.ndarray]]) -> pa.RecordBatch:
    """The result rows of some texts from their spans."""
    spans = np.concatenate([s for _, s in found]) if found else np.zeros((0, 4), np.int64)
    items = np.array([p.items[i][0] for p, s in found for i in s[:, 1]], object)
    order = np.argsort(spans[:, 0], kind="stable")
    (row, _, first, end), items = spans[order].T, items[order]
    depth = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, end, -1)
    before = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80))) if len(row) else np.zeros(1, np.int64)
    base = before[texts.offsets[row]]
    columns = {
        "item": pa.array(items, pa.string()),
        "first_word": pa.array(first - words.rows[row]),
        "end_word": pa.array(end - words.rows[row]),
        "start": pa.array(before[words.starts[first]] - base),
        "end": pa.array(before[words.ends[end - 1]] - base),
    }
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )
    n_hit = sums_by_row(np.cumsum(depth)[:-1] > 0, words.rows)
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(words.rows)), pa.array(n_hit), lists], ["id", "n_words", "n_hit", "spans"])


def is_contaminated(min_share: float = 0.05) -> Column:
    """True where at least this share of a document's words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.lit(min_share).cast("decimal(9,6)") * F.col("n_words")))
