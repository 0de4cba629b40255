"""Token ids of whole texts from a tokenizer file, encoding each different word once per worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ingestgate.llm.text import SPACE_TABLE, Texts, hash_runs

MAX_REMEMBERED = 3_000_000

# Spark runs one worker per core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class WordwiseTokenizer:
    """Encodes texts as the tokenizer would, piece by piece.

    A piece is a word with the white space before it.  No token of a pre-tokenizer that
    splits at white space crosses the border between two pieces, so the ids of the pieces
    in a row are the ids of the text.  Ids are kept by the pieces' 64-bit hashes; beyond
    ``MAX_REMEMBERED`` pieces the memory starts anew.
    The name of a special token within a text is that token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new_ids = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        slots = np.arange(len(hashes)) + len(self.bounds) - 1
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, new_ids))
        at = np.searchsorted(self.known, hashes)
        self.known, self.slots = np.insert(self.known, at, hashes), np.insert(self.slots, at, slots)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after the other, and where each row's ids begin and end."""
        starts = _piece_starts(texts)
        unique, first, which = np.unique(hash_runs(texts.data, starts), return_index=True, return_inverse=True)
        if len(self.known) + len(unique) > MAX_REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, unique)
        missing = np.ones(len(unique), bool)
        if len(self.known):
            missing = self.known[np.minimum(at, len(self.known) - 1)] != unique
        if missing.any():
            ends = np.append(starts[1:], len(texts.data))
            data = texts.data.tobytes()
            spans = first[missing]
            self._learn(unique[missing], [data[a:b].decode() for a, b in zip(starts[spans].tolist(), ends[spans].tolist())])
            at = np.searchsorted(self.known, unique)
        slots = self.slots[at][which] if len(unique) else np.zeros(0, np.int64)
        begins, lengths = self.bounds[slots], self.bounds[slots + 1] - self.bounds[slots]
        after = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(begins - after[:-1], lengths) + np.arange(after[-1])]
        return ids, after[np.searchsorted(starts, texts.offsets)]


def _piece_starts(texts: Texts) -> np.ndarray:
    """Starts of rows, and of white space right after a character that certainly is none.

    Unicode white space takes two or three bytes in UTF-8, the last but one being C2, 80, 81 or 9A.
    """
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64)
    space = SPACE_TABLE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1] & ((data[:-1] > 0x20) & (data[:-1] != 0x7F))
    unsure = np.flatnonzero(starts[2:-1] & (data[1:-1] >= 0x80)) + 2
    starts[unsure[np.isin(data[unsure - 2], (0xC2, 0x80, 0x81, 0x9A))]] = False
    starts[texts.offsets] = True
    return np.flatnonzero(starts[:-1])


@lru_cache(maxsize=2)
def wordwise_tokenizer(definition: str) -> WordwiseTokenizer:
    """One tokenizer per worker process and definition, kept from task to task."""
    return WordwiseTokenizer(definition)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each row's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
