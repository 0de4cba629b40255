"""Streaming jobs: same result as batch, and no loss or repeats across restarts and retried batches."""

import dataclasses
import datetime as dt
import glob
import tempfile
import uuid

import pytest

from ingestgate.operators.validate import DEAD_LETTER_TABLE
from ingestgate.plans.common import topic_contract, topic_records
from ingestgate.plans.pipeline_batch import batch_validate_split
from ingestgate.sinks.tables import ROUTING, ValidationWriter
from ingestgate.sources.topics import RECORD_ID

TOPIC = "appsflyer-s2s"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ingestgate-test-", dir="/tmp")


def routing(spark, out_dir):
    return sorted(tuple(r) for r in spark.read.parquet(f"{out_dir}/{ROUTING}").select(*RECORD_ID, "destination").collect())


def test_batch_rerun_leaves_tables_unchanged(spark, odd_dir):
    out = scratch()
    first = batch_validate_split(spark, odd_dir, out_dir=out).count()
    events = spark.read.parquet(f"{out}/appsflyers2s").count()
    bad = spark.read.parquet(f"{out}/{DEAD_LETTER_TABLE}").count()
    assert batch_validate_split(spark, odd_dir, out_dir=out).count() == first
    assert spark.read.parquet(f"{out}/appsflyers2s").count() == events
    assert spark.read.parquet(f"{out}/{DEAD_LETTER_TABLE}").count() == bad
    assert events + bad == first
    assert spark.read.parquet(f"{out}/appsflyers2s").drop("load_id").columns == list(
        topic_contract(spark, odd_dir, TOPIC).names
    )


def test_retried_micro_batch_writes_once(spark, odd_dir):
    out = scratch()
    contract = topic_contract(spark, odd_dir, TOPIC)
    batch = topic_records(spark, odd_dir, TOPIC).dropDuplicates(RECORD_ID)
    run = ValidationWriter(contract, out).foreach_batch("p")
    run(batch, 0)
    run(batch, 0)
    assert spark.read.parquet(f"{out}/{ROUTING}").count() == batch.count()


def test_failure_between_writes_then_retry_leaves_one_copy(spark, odd_dir, monkeypatch):
    import pytest

    from ingestgate.sinks import tables

    out = scratch()
    contract = topic_contract(spark, odd_dir, TOPIC)
    batch = topic_records(spark, odd_dir, TOPIC).distinct()
    real = tables.write_load
    calls = {"n": 0}

    def failing(df, path, load_id):
        calls["n"] += 1
        if path.endswith(DEAD_LETTER_TABLE) and calls["n"] < 3:
            raise RuntimeError("made-up failure for the test: executor lost")
        return real(df, path, load_id)

    monkeypatch.setattr(tables, "write_load", failing)
    run = ValidationWriter(contract, out).foreach_batch("p")
    with pytest.raises(RuntimeError):
        run(batch, 0)
    run(batch, 0)
    events = spark.read.parquet(f"{out}/appsflyers2s").count()
    bad = spark.read.parquet(f"{out}/{DEAD_LETTER_TABLE}").count()
    assert events + bad == batch.count() == spark.read.parquet(f"{out}/{ROUTING}").count()
