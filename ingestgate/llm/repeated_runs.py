"""Find passages that repeat the same words over and over, such as loops of a generator or pasted menus.

A run is a stretch of words in which every word equals the one ``period`` words on.  Each of its words
occurs once a period, so a word that is rarer than the least number of repeats can't be part of one: it splits
its text.  Words are counted anew within the pieces, until no piece is split any more.  Little ordinary text is
left then, and only there are words compared with those at a distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.text import SPACE_TABLE, Texts, Words, find_words, hash_runs, mix, text_slices

PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_at_rare_words(words: np.ndarray, rows: np.ndarray, min_repeats: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are left, and the number of the segment that each lies in.

    Every word occurs ``min_repeats`` times or more within its segment, and no segment has fewer than ``min_words``.
    """
    at, segment = np.arange(len(words)), rows
    stable, n_stable = [(at[:0], at[:0])], 0
    while len(at):
        _, which, count = np.unique(mix(segment.astype(np.uint64)) ^ words[at], return_inverse=True, return_counts=True)
        frequent = count[which] >= min_repeats
        whole = np.ones(int(segment[-1]) + 1, bool)
        whole[segment[~frequent]] = False
        at, parent = at[frequent], segment[frequent]
        if not len(at):
            break
        first = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(parent) > 0)))
        segment = np.cumsum(first) - 1
        long_enough = np.bincount(segment)[segment] >= min_words
        done = long_enough & whole[parent]
        stable.append((at[done], segment[done] + n_stable))
        n_stable += int(segment[-1]) + 1
        more = long_enough & ~whole[parent]
        at, segment = at[more], segment[more]
    at, segment = map(np.concatenate, zip(*stable, strict=True))
    order = np.argsort(at)
    return at[order], np.cumsum(np.diff(segment[order], prepend=-1) != 0)


def periodic_runs(words: np.ndarray, rows: np.ndarray, min_repeats: int = 4, min_words: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``words`` holds the words' hashes, and ``rows`` the ascending number of the text that each belongs to.  A run has
    ``min_repeats`` times its period and ``min_words``, and can't be extended to either side.

    Distances are scanned from one power of two to the next.  Windows of as many words as the longest of these
    distances can't recur sooner than after one period within a run.  So a run shows as a stretch of windows
    that all recur at the same distance.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three repeats")
    at, segment = split_at_rare_words(words, rows, min_repeats, min_words)
    found, size = [np.zeros((3, 0), np.int64)], 1
    windows = mix(segment.astype(np.uint64)) ^ words[at]
    while len(at):
        order = np.argsort(windows, kind="stable")
        recurs = windows[order[1:]] == windows[order[:-1]]
        distance = np.zeros(len(at), np.int64)
        distance[order[:-1][recurs]] = (at[order[1:]] - at[order[:-1]])[recurs]
        distance[(distance > size) | (2 * distance <= size)] = 0
        # The last window of a segment never recurs, so no stretch crosses its end.
        edge = np.flatnonzero(np.diff(distance, prepend=0))
        start, period = edge[:-1], distance[edge[:-1]]
        length = np.diff(edge) - 1 + period + size
        run = (period > 0) & (length >= np.maximum(min_words, min_repeats * period))
        found.append(np.stack((at[start[run]], length[run], period[run])))
        # The next windows are twice as long; they need room in their segment, which needs room for the next distances.
        last = np.searchsorted(segment, segment, "right")
        first = np.searchsorted(segment, segment, "left")
        partner = np.arange(len(at)) + size
        fits = (partner < last) & (last - first + size - 1 >= min_repeats * (size + 1))
        partner = partner[fits]
        windows = mix(windows[fits] * PAIR_FACTOR + windows[partner])
        at, segment, size = at[fits], segment[fits], 2 * size
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(texts: Texts, words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that a run repeats after its first period."""
    depth = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    row = words.row_of_each()[kept]
    followed = np.zeros(len(kept), bool)
    followed[:-1] = row[1:] == row[:-1]
    data = np.append(texts.data, np.uint8(0x20))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept]] -= 1
    taken = np.cumsum(inside[:-1]).astype(bool)
    spaces = words.ends[kept[followed]]
    taken[spaces], data[spaces] = True, 0x20
    offsets = np.concatenate(([0], np.cumsum(taken)))[texts.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])]).cast(pa.string())


def find_repeated_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every document: its runs by start and period, and its text with each run cut to one period.

    Words are separated by ASCII white space and numbered from 0.  A null, empty or blank text has no runs and collapses to an empty
    one.  Rows with equal or no ids are documents of their own; other columns are ignored.  Every text is worked on
    alone, whole, and in time that grows little faster than its length.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = find_words(texts)
                row = words.row_of_each()
                start, length, period = periodic_runs(hash_runs(texts.data, words.starts, SPACE_TABLE), row, min_repeats, min_words)
                of_row = row[start]
                fields = [pa.array(start - words.rows[of_row]), pa.array(length), pa.array(period)]
                bounds = pa.array(np.searchsorted(of_row, np.arange(len(texts) + 1)), pa.int32())
                runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                ids = batch["id"].slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, runs, collapse(texts, words, start, length, period)], [id_col, "runs", "collapsed"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(find, f"`{id_col}` {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
