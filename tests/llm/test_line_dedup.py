from collections import defaultdict

import numpy as np

from ingestgate.llm import line_dedup
from ingestgate.llm.cuckoo import CuckooFilter
from ingestgate.llm.line_dedup import LineIndex, drop_shared_lines
from ingestgate.session import fresh_work_dir

SPACE = " \t\n\x0b\x0c\r"


def hashes(n, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, n, dtype=np.uint64)


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    cuckoo = CuckooFilter(100)
    first, second, absent = hashes(3000), hashes(5000, 1), hashes(20_000, 2)
    cuckoo.add(first)
    cuckoo.add(second)
    assert cuckoo.contains(first).all() and cuckoo.contains(second).all()
    assert cuckoo.contains(absent).mean() < 0.01
    cuckoo.remove(first)
    assert cuckoo.contains(second).all()
    assert cuckoo.contains(first).mean() < 0.01
    again = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert again.contains(second).all()
    cuckoo.remove(second)
    assert not any(table.any() for table in cuckoo.tables)


def test_filter_takes_equal_marks():
    cuckoo = CuckooFilter(10)
    same = np.full(100, 12345, np.uint64)
    cuckoo.add(same)
    assert cuckoo.contains(same).all()


def brute(rows, min_docs, min_chars):
    def key(line):
        key = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
        return key if len(key) >= min_chars else None

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if key(line) and doc is not None:
                holders[key(line)].add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or not key(x) or len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


ROWS = [
    (1, "Shared line\nown line one\n  shared LINE\t\nshort"),
    (2, "shared line\nshort\nÄäÄä line\n"),
    (3, "x\nshared line  "),
    (4, "short\nÄäÄä line\nanother own line"),
    (5, "short\nÄäÄä LINE"),
    (5, "short\nÄäÄä LINE"),
    (6, "short\nääää line"),
    (None, "shared line\nshared line"),
    (7, None),
    (8, ""),
    (9, "\n\nonly here\n\n"),
]


def test_matches_a_count_of_all_lines(spark, odd_texts):
    rows = ROWS + [(100 + i, t) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame([(*r, "k", 1, 2) for r in rows], "doc_id long, text string, key string, drop int, n_lines int").repartition(3)
    result = drop_shared_lines(docs, min_docs=3, min_chars=6)
    assert set(result.columns) == {"doc_id", "text", "key", "drop", "n_lines", "n_dropped"}
    got = [(r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in result.collect()]
    assert sorted(got, key=str) == brute(rows, 3, 6)


def test_only_lines_that_the_filters_report_are_dropped(spark, monkeypatch):
    docs = spark.createDataFrame([r for r in ROWS if r[0] != 5], "doc_id long, text string").repartition(3)
    one_by_one = "spark.sql.execution.arrow.maxRecordsPerBatch"  # equal lines of a batch need no filter
    spark.conf.set(one_by_one, 1)
    try:
        assert sum(r.n_dropped for r in drop_shared_lines(docs, min_docs=3, min_chars=6).collect()) > 0
        monkeypatch.setattr(line_dedup, "CuckooFilter", Ignorant)
        assert sum(r.n_dropped for r in drop_shared_lines(docs, min_docs=3, min_chars=6).collect()) == 0
    finally:
        spark.conf.unset(one_by_one)


class Ignorant(CuckooFilter):
    """A filter that never knows a line."""

    def contains(self, hashes):
        return np.zeros(len(hashes), bool)


def test_lines_that_a_filter_took_for_others_are_not_forgotten(spark, monkeypatch):
    """All marks are made equal here, so that every line but a shard's first is taken for another."""
    monkeypatch.setattr(line_dedup, "hashes_of", lambda keys: np.full(len(keys), 7, np.uint64))

    def table(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    index = LineIndex(spark, fresh_work_dir(spark, "lines"), min_chars=5, n_shards=1)
    parts = [table((1, "first line\nsecond line")), table((2, "third line\nfirst line")), table((3, "second line\nthird line"))]
    for part in parts:
        index.add(part)
    assert {(r.n_docs, r.keeper) for r in index.shared_lines(2).collect()} == {(2, 2), (2, 3)}
    index.remove(parts[0])
    index.remove(parts[1])
    index.add(parts[0])
    assert [(r.n_docs, r.keeper) for r in index.shared_lines(2).collect()] == [(2, 3)]


def test_removed_documents_leave_no_trace(spark):
    def table(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    def shared(index):
        return {(bytes(r.key), r.n_docs, r.keeper) for r in index.shared_lines(2).collect()}

    first = table([(1, "a line for all\nline of one"), (2, "a line for all\nline of two")])
    later = table([(3, "a line for all\nline of two\nline of three"), (4, "line of three")])
    index = LineIndex(spark, fresh_work_dir(spark, "lines"), min_chars=5, n_shards=3)
    index.add(first)
    before, filters = shared(index), {r.shard: CuckooFilter.from_bytes(r.filter) for r in index.filters().collect()}
    index.add(later)
    assert {(n, keeper) for _, n, keeper in shared(index)} == {(3, 3), (2, 3), (2, 4)}
    index.remove(later)
    assert shared(index) == before
    for row in index.filters().collect():
        marks = sum((t != 0).sum() for t in CuckooFilter.from_bytes(row.filter).tables)
        assert marks == (sum((t != 0).sum() for t in filters[row.shard].tables) if row.shard in filters else 0)


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
