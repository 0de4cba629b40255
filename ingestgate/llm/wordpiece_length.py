"""Count the word pieces of whole texts in one pass, without building the pieces."""

from __future__ import annotations

from collections import deque
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.text import SPACE_TABLE, find_words, hash_runs, sums_by_row, text_slices

MAX_REMEMBERED = 3_000_000
WORD_START = "▁"


class LongestMatchCounter:
    """Number of pieces that greedy longest-match-first tokenisation gives a word.

    ``first`` are pieces that begin a word and ``later`` those that continue it.  An empty one in ``first`` is a word
    start that stands alone where no longer piece begins the word.  Both are in one trie.  Where
    a text leaves the trie, the node's failure link leads on to where the rest of what was read goes on, and
    its number of popped pieces says how many pieces end on the way, so each character is read once.
    """

    BEGIN, WITHIN = 0, 1

    def __init__(self, first: Collection[str], later: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((self.BEGIN, first), (self.WITHIN, later)):
            for piece in filter(None, pieces):
                node = root
                for letter in piece:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                ends.add(node)
        self.link = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        if "" in first:
            self.link[self.BEGIN], self.popped[self.BEGIN] = self.WITHIN, 1
        queue = deque((self.BEGIN, self.WITHIN))
        while queue:
            parent = queue.popleft()
            for letter, node in self.children[parent].items():
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = self.WITHIN, 1
                    continue
                back, popped = self.link[parent], self.popped[parent]
                while back >= 0 and letter not in self.children[back]:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[node], self.popped[node] = self.children[back][letter], popped

    def count(self, word: str) -> int:
        """The number of pieces, or 0 if the word can't be built from pieces."""
        children, link, popped = self.children, self.link, self.popped
        node, total = self.BEGIN, 0
        for letter in word:
            while letter not in children[node]:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 0
            node = children[node][letter]
        while node != self.WITHIN:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 0
        return total


def sentencepiece_vocabulary(model_file: str) -> tuple[list[str], list[str]]:
    """Pieces that begin a word, without their mark, and pieces that continue one.

    The mark alone is an empty piece among the first.  Where a text itself has the mark within a word, pieces with it go on
    from there, so all pieces are among the later ones.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p[0] == WORD_START], pieces


def count_word_pieces(docs: DataFrame, first: list[str], later: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words``, ``n_pieces`` and ``n_unknown`` of each document.

    Words stand between ASCII white space.  One that can't be built from pieces is one unknown piece.
    Null and empty texts have none.  Rows with equal ids each have a row; other columns are ignored.
    The vocabulary, a fixed list, goes to every worker, which also remembers up to ``MAX_REMEMBERED`` words by
    64-bit hashes.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast((first, later))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LongestMatchCounter(*vocabulary.value)
        known, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = find_words(texts)
                unique, first_at, which = np.unique(hash_runs(texts.data, words.starts, SPACE_TABLE), return_index=True, return_inverse=True)
                if len(known) > MAX_REMEMBERED:
                    known, pieces = known[:0], pieces[:0]
                new = ~np.isin(unique, known, assume_unique=True)
                data, at = texts.data.tobytes(), first_at[new]
                spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
                found = np.array([counter.count(data[a:b].decode()) for a, b in spans], np.int64)
                place = np.searchsorted(known, unique[new])
                known, pieces = np.insert(known, place, unique[new]), np.insert(pieces, place, found)
                each = pieces[np.searchsorted(known, unique)][which] if len(unique) else np.zeros(0, np.int64)
                columns = [np.diff(words.rows), sums_by_row(np.maximum(each, 1), words.rows), sums_by_row(each == 0, words.rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.first_row, len(texts)), *map(pa.array, columns)], ["id", "n_words", "n_pieces", "n_unknown"]
                )

    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(count, f"id {id_type}, n_words bigint, n_pieces bigint, n_unknown bigint").withColumnRenamed("id", id_col)
