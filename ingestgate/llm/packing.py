"""Pack tokenised documents into fixed-length training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.text import text_slices
from ingestgate.llm.tokens import with_end, wordwise_tokenizer

GROUP_BYTES = 3 << 20


class OpenWindows:
    """Windows with room left, found by a segment tree over their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room that still holds ``length``, and its room."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything in its parent lies to the left
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, none longer than ``window``, and the number of windows."""
    into, offsets = [0] * len(lengths), [0] * len(lengths)
    opened = OpenWindows(window)
    n_windows = 0
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take_tightest(lengths[piece])
        if found is None:
            found, n_windows = (n_windows, window), n_windows + 1
        into[piece], offsets[piece] = found[0], window - found[1]
        if found[1] > lengths[piece]:
            opened.add(found[0], found[1] - lengths[piece])
    return into, offsets, n_windows


def cut_into_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece: full windows first, then the rest."""
    pieces = -(-lengths // window)
    document = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    return document, start, np.minimum(window, lengths[document] - start)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``window`` tokens.

    Columns: the id; ``start``, the piece's first token within its document; ``length``; ``ids``,
    little-endian unsigned 32-bit token ids; ``doc_tokens`` of the whole document with its end token;
    ``sequence_id``; ``offset`` within the sequence.
    Documents are packed in groups of some megabytes of text within each partition, so no data moves
    between tasks and each task holds one group at a time.
    A null or empty text is a document of one end token.  Rows with the same id, or none, are
    documents of their own.  Other columns are ignored.  No rows give no rows.
    """
    definition = Path(tokenizer_file).read_text()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = wordwise_tokenizer(definition)
        next_sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch["text"], GROUP_BYTES):
                ids, bounds = with_end(*tokenizer.encode(texts), end_id)
                doc_tokens = np.diff(bounds)
                document, start, length = cut_into_windows(doc_tokens, window)
                into, offsets, n_windows = best_fit_decreasing(length.tolist(), window)
                # The pieces lie one after the other in ids, so they share its buffer.
                ends = np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(texts.first_row, len(texts)).take(pa.array(document)),
                        pa.array(start),
                        pa.array(length),
                        binary,
                        pa.array(doc_tokens[document]),
                        pa.array(np.array(into, np.int64) + next_sequence),
                        pa.array(offsets, pa.int64()),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
                next_sequence += n_windows

    return chosen.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
