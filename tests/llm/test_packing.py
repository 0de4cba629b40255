import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ingestgate.llm.packing import best_fit_decreasing, pack_documents


def brute_best_fit(lengths, window):
    """Room left in each window when every piece goes to the fullest window that holds it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(window - length)
    return sorted(rooms)


def test_best_fit_matches_a_scan_of_all_windows():
    rng = np.random.default_rng(3)
    for window in (1, 7, 64, 100):
        lengths = rng.integers(1, window + 1, 200).tolist()
        into, offsets, n = best_fit_decreasing(lengths, window)
        used = [0] * n
        for w, o, length in sorted(zip(into, offsets, lengths, strict=True)):
            assert o == used[w]
            used[w] += length
        assert sorted(window - u for u in used) == brute_best_fit(lengths, window)


def test_pieces_hold_every_token_once(spark, tokenizer_dir, odd_texts):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in enumerate(odd_texts)], "doc_id long, text string, start long, id int").repartition(3)
    rows = pack_documents(docs, path, window=64).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(odd_texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        got = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in got) == np.array(expected, "<u4").tobytes()
        assert {r.doc_tokens for r in got} == {len(expected)}
        assert [r.start for r in got] == list(np.cumsum([0] + [r.length for r in got])[:-1])
    for placed in sequences.values():
        end = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_no_documents(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0


def test_rows_without_an_id_are_documents(spark, tokenizer_dir):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c")], "doc_id long, text string")
    rows = pack_documents(docs, f"{tokenizer_dir}/word_bpe_49k.json").collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows) == [(0, 3), (0, 3), (1, 2)]
    assert len({zlib.crc32(r.ids) for r in rows}) == 2
