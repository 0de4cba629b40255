"""Stored tables while they are joined, filled and erased, and offsets however they arrive."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, Field
from ingestgate.operators.validate import DEAD_LETTER_TABLE, decode, parse
from ingestgate.operators.written_offsets import joined_bitmaps, offset_bitmaps, without_written
from ingestgate.session import fresh_work_dir
from ingestgate.sinks.loads import LoadedTables
from ingestgate.sinks.tables import ROUTING, ROUTING_SCHEMA, ValidationWriter
from ingestgate.sinks.upkeep import (
    FILLED,
    FILLED_SCHEMA,
    ConcurrentChangeError,
    devices_without_consent,
    erase_rows,
    fill_added_columns,
    join_loads,
)
from ingestgate.sources.topics import ENVELOPE_SCHEMA


def contract(*optional):
    return Contract("t", (Field("a", "AutoString", True, 1), *(Field(n, "AutoString", False, i) for i, n in enumerate(optional, 2))))


def envelopes(spark, payloads):
    """Records given as ``{offset: payload}``, a minute apart."""
    at = dt.datetime(2026, 3, 1)
    rows = [(b'"k"', json.dumps(p).encode(), "t", 0, o, at + dt.timedelta(minutes=o), 0, None) for o, p in payloads.items()]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.drop("load_id").collect()), key=repr)


def current(spark, folder, of):
    tables = LoadedTables(spark, folder)
    events = rows_of(tables.read("t", of.schema))
    assert len(events) + tables.read(DEAD_LETTER_TABLE, "path string").count() == tables.read(ROUTING, ROUTING_SCHEMA).count()
    return events


def test_loads_are_joined_while_others_are_written(spark, monkeypatch):
    folder, of = fresh_work_dir(spark, "join"), contract("b")
    write = ValidationWriter(of, folder).foreach_batch("s")
    for n in range(4):
        write(envelopes(spark, {o: {"a": "same"} if o % 2 else {} for o in range(10 * n, 10 * n + 10)}), n)
    before, tables = current(spark, folder, of), LoadedTables(spark, folder)
    replace = LoadedTables.replace

    def late(self, *args):
        """A micro-batch ends while the joined load is being written."""
        monkeypatch.setattr(LoadedTables, "replace", replace)
        write(envelopes(spark, {100: {"a": "new"}}), 4)
        return replace(self, *args)

    monkeypatch.setattr(LoadedTables, "replace", late)
    assert join_loads(spark, folder, of) == 4
    assert current(spark, folder, of) == sorted([*before, ("new", None)])
    assert len(tables.current().loads) == 2
    assert sum("load_id=joined" in f for f in tables.read("t", of.schema).inputFiles()) == 1
    for n in (3, 4):  # retried after they were joined
        write(envelopes(spark, {o: {"a": "again"} for o in range(200, 210)}), n)
    write(envelopes(spark, {5: {"a": "landed again"}, 101: {"a": "newer"}}), 5)
    assert current(spark, folder, of) == sorted([*before, ("new", None), ("newer", None)])


def test_of_two_jobs_on_the_same_loads_one_changes_nothing(spark, monkeypatch):
    folder, of = fresh_work_dir(spark, "race"), contract()
    for n in range(2):
        ValidationWriter(of, folder).write(envelopes(spark, {n: {"a": str(n)}}), "s", n)
    replace = LoadedTables.replace

    def second(self, *args):
        monkeypatch.setattr(LoadedTables, "replace", replace)
        assert join_loads(spark, folder, of) == 2
        return replace(self, *args)

    monkeypatch.setattr(LoadedTables, "replace", second)
    with pytest.raises(ConcurrentChangeError):
        join_loads(spark, folder, of)
    assert current(spark, folder, of) == [("0",), ("1",)]


def test_a_list_is_never_overwritten(spark):
    tables = LoadedTables(spark, fresh_work_dir(spark, "lists"))
    other = LoadedTables(spark, tables.folder)

    def slow(state):
        if not state.last_batch:
            other.change(lambda s: s.last_batch.update(other=1) is None)
        state.last_batch["own"] = 1
        return True

    assert tables.change(slow)
    assert tables.current().last_batch == {"other": 1, "own": 1}


def test_old_lists_of_this_process_go(spark):
    folder = fresh_work_dir(spark, "many-lists")
    for n in range(30):
        assert LoadedTables(spark, folder).change(lambda state, n=n: state.last_batch.update(s=n) is None)
    assert LoadedTables(spark, folder).current().last_batch == {"s": 29}
    assert len([f for f in os.listdir(f"{folder.removeprefix('file://')}/_current") if f.isdigit()]) == 20


def test_added_columns_are_filled_in_stored_rows(spark):
    folder, old, new = fresh_work_dir(spark, "fill"), contract("b"), contract("b", "c", "d")
    payloads = {o: {"a": f"a{o % 3}", "b": "x", "c": f"c{o}", "d": None if o % 2 else {"e": o}} for o in range(12)}
    payloads |= {12: {"c": "invalid"}, 13: {"a": "gone", "c": "lost"}, 14: {"a": "a0", "b": "x"}}
    for n in range(3):
        ValidationWriter(old, folder).write(envelopes(spark, {o: p for o, p in payloads.items() if o % 3 == n}), "s")
    ValidationWriter(new, folder).write(envelopes(spark, {20: {"a": "late", "c": "kept"}}), "s")
    tables = LoadedTables(spark, folder)
    untouched = list(tables.current().loads)[-1]
    in_topic = envelopes(spark, {o: p for o, p in payloads.items() if o != 13} | {99: {"a": "a0", "b": "x", "c": "never stored"}})
    assert fill_added_columns(spark, folder, new, in_topic) == 3

    def text(value):
        return json.dumps(value, separators=(",", ":")) if isinstance(value, dict) else value

    expected = [(p["a"], p.get("b"), p.get("c") if o != 13 else None, text(p.get("d"))) for o, p in payloads.items() if "a" in p]
    assert current(spark, folder, new) == sorted([*expected, ("late", None, "kept", None)], key=repr)
    assert untouched in tables.current().loads
    filled = rows_of(tables.read(FILLED, FILLED_SCHEMA))
    assert filled == sorted([("t", 0, o, n, text(p[n])) for o, p in payloads.items() if o < 12 for n in "cd" if p[n] is not None], key=repr)
    version = tables.current().version
    assert fill_added_columns(spark, folder, new, in_topic) == 0
    assert tables.current().version == version


def test_devices_are_erased_from_both_tables(spark):
    folder, of = fresh_work_dir(spark, "erase"), contract("id", "ok")
    payloads = {
        0: {"a": 1, "id": "gone", "ok": "true"},
        1: {"id": "gone"},
        2: {"a": 1, "id": "gone", "ok": False},
        3: {"a": 1, "id": "gone", "ok": "perhaps"},
        4: {"a": 1, "id": "back", "ok": "FALSE"},
        5: {"a": 1, "id": "back", "ok": True},
        6: {"a": 1, "id": " ", "ok": "false"},
        7: {"ok": "false"},
    }
    for n in range(2):
        ValidationWriter(of, folder).write(envelopes(spark, {o: p for o, p in payloads.items() if o // 4 == n}), "s")
    records = parse(decode(envelopes(spark, payloads)), of)
    withdrawn = devices_without_consent(records, "id", "ok")
    assert [r.id for r in withdrawn.collect()] == ["gone"]
    erased = records.where(F.col("payload.id") == "gone")
    kept = list(LoadedTables(spark, folder).current().loads)[1]
    assert erase_rows(spark, folder, of, withdrawn, "id", erased) == 1
    tables = LoadedTables(spark, folder)
    assert kept in tables.current().loads
    assert {r.id for r in tables.read("t", of.schema).collect()} == {"back", " "}
    assert [json.loads(r.json_data_string) for r in tables.read(DEAD_LETTER_TABLE, "json_data_string string").collect()] == [payloads[7]]
    assert erase_rows(spark, folder, of, withdrawn, "id", erased) == 0
    ValidationWriter(of, folder).write(envelopes(spark, payloads), "s")  # landed again
    assert tables.read("t", of.schema).count() == 3


def test_offset_bitmaps(spark):
    rng = random.Random(1)
    edges = [0, 1, 7, 8, 32767, 32768, 32769, 65536, 10**12]
    first = {(p, o) for p in (0, 1) for o in [*edges[::2], *(rng.randrange(200_000) for _ in range(500))]}
    then = {(p, o) for p in (0, 1, 2) for o in [*edges, *(rng.randrange(200_000) for _ in range(500))]} | set(rng.sample(sorted(first), 200))

    def records(ids):
        return spark.createDataFrame([("t", *i) for i in ids], "topic string, partition int, offset long")

    halves = [records(sorted(first)[::2]), records(sorted(first)[1::2])]
    bitmaps = offset_bitmaps(halves[0]).union(offset_bitmaps(halves[1]))
    assert {(r.partition, r.offset) for r in without_written(records(then), bitmaps).collect()} == then - first
    assert without_written(records(first), joined_bitmaps(bitmaps)).count() == 0
    assert without_written(records(first), bitmaps.limit(0)).count() == len(first)
