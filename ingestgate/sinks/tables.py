"""The validation job's tables: each batch of topic records becomes one load of all of them.

Tables below the output folder, as described in :mod:`ingestgate.sinks.loads`:

* ``<event table>/`` valid records, the contract's columns only
* ``baddatatable/`` invalid records as dead-letter rows
* ``_routing/`` ``topic, partition, offset, destination`` of every record
* ``_offsets/`` the same records as one bit each, to tell those that are landed again
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.contracts import Contract
from ingestgate.operators.validate import (
    DEAD_LETTER_TABLE,
    accepted,
    classify,
    decode,
    dead_letter_rows,
    destination,
    parse,
)
from ingestgate.operators.written_offsets import OFFSETS_SCHEMA, offset_bitmaps, without_written
from ingestgate.sinks.loads import LOAD, Current, LoadedTables, load_id_for, read_if_written, write_load
from ingestgate.sources.topics import RECORD_ID

ROUTING = "_routing"
OFFSETS = "_offsets"
ROUTING_SCHEMA = "topic string, partition int, offset bigint, destination string"
DEAD_LETTER_SCHEMA = "json_data_string string, error_reason string, path string, event_time date"


def read_loads(spark: SparkSession, path: str, schema) -> DataFrame:
    """All loads of a table, without the load column; empty when nothing was ever written."""
    table = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if table is None else table.drop(LOAD)


def read_routing(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each written record and the table it went to."""
    return LoadedTables(spark, out_dir).read(ROUTING, ROUTING_SCHEMA).select(*RECORD_ID, "destination")


class ValidationWriter:
    """Parse a batch of topic records once and write the event table, dead-letter table and routing log."""

    def __init__(self, contract: Contract, out_dir: str, now: dt.datetime | Column | None = None):
        self.contract = contract
        self.out_dir = out_dir.rstrip("/")
        self.now = now

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def unwritten(self, records: DataFrame) -> DataFrame:
        """Each record that no listed load has written, once, whatever its offset."""
        tables = LoadedTables(records.sparkSession, self.out_dir)
        return without_written(records.dropDuplicates(RECORD_ID), tables.read(OFFSETS, OFFSETS_SCHEMA))

    def write(self, records: DataFrame, pipeline: str, number: int | None = None) -> bool:
        """Write the records (envelope columns) that are new as the next load of a pipeline, or as its load ``number``.

        A load that is listed already is left as it is, even if it has been joined with others.  One that failed
        before it was listed is written again under its name.
        """
        tables = LoadedTables(records.sparkSession, self.out_dir)
        done = tables.current().last_batch.get(pipeline, -1)
        number = done + 1 if number is None else number
        if number <= done:
            return False
        load_id = load_id_for(pipeline, number)
        pending = self.unwritten(records.select("key", "value", *RECORD_ID))
        parsed = classify(parse(decode(pending), self.contract), self.contract).drop("key", "value")
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_load(accepted(parsed, self.contract), self.path(self.contract.table), load_id)
            bad = dead_letter_rows(parsed.where(~F.col("is_valid")), self.now)
            write_load(bad.withColumn("event_time", F.col("event_time").cast("date")), self.path(DEAD_LETTER_TABLE), load_id)
            routing = parsed.select(*RECORD_ID, destination(self.contract).alias("destination"))
            write_load(routing, self.path(ROUTING), load_id)
            write_load(offset_bitmaps(parsed), self.path(OFFSETS), load_id)
        finally:
            parsed.unpersist()

        def listed(state: Current) -> bool:
            if state.last_batch.get(pipeline, -1) >= number:
                return False
            written = tables.tables_of(load_id, (self.contract.table, DEAD_LETTER_TABLE, ROUTING, OFFSETS))
            if written:
                state.loads[load_id] = {"tables": written, "columns": [self.contract.table, *self.contract.names]}
            state.last_batch[pipeline] = number
            return True

        return tables.change(listed)

    def foreach_batch(self, name: str):
        """A ``foreachBatch`` function; ``name`` must be unique per checkpoint, as batch ids restart with one."""

        def run(batch: DataFrame, batch_id: int) -> None:
            self.write(batch, name, batch_id)

        return run
