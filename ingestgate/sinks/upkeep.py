"""Changes to rows that are stored already: joining loads, filling added columns, erasing devices.

Each job writes the new rows as a load of their own and then puts it on the list in place of the old ones, in
one step.  So a job that is stopped has changed nothing and can be run again, readers never see half of it, and a stream
can write new loads meanwhile.  If two jobs rewrite the same loads, the slower one changes nothing and says so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.contracts import Contract
from ingestgate.operators.skew import broadcast_if_small
from ingestgate.operators.validate import DEAD_LETTER_TABLE, classify, field, parse
from ingestgate.operators.written_offsets import OFFSETS_SCHEMA, joined_bitmaps
from ingestgate.sinks.loads import LOAD, LoadedTables, write_load
from ingestgate.sinks.tables import DEAD_LETTER_SCHEMA, OFFSETS, ROUTING, ROUTING_SCHEMA
from ingestgate.sources.topics import RECORD_ID

FILLED = "_filled"
FILLED_SCHEMA = "topic string, partition int, offset bigint, column_name string, column_value string"
ERASED = "_erased"
ERASED_SCHEMA = "topic string, partition int, offset bigint"


class ConcurrentChangeError(RuntimeError):
    """Another job replaced the same loads first; nothing was changed."""


def _schemas(contract: Contract) -> dict:
    return {
        contract.table: contract.schema,
        DEAD_LETTER_TABLE: DEAD_LETTER_SCHEMA,
        ROUTING: ROUTING_SCHEMA,
        OFFSETS: OFFSETS_SCHEMA,
        FILLED: FILLED_SCHEMA,
        ERASED: ERASED_SCHEMA,
    }


def _rewrite(tables: LoadedTables, contract: Contract, columns: list[str], old: list[str], name: str, changed: dict[str, DataFrame]) -> None:
    """Replace loads by one that holds ``changed`` tables, and the rows of the others as they are."""
    new = f"{name}-{uuid.uuid4().hex[:12]}"
    for table, schema in _schemas(contract).items():
        rows = changed.get(table)
        if rows is None:
            if not any(table in tables.current().loads[load]["tables"] for load in old):
                continue
            rows = tables.read(table, schema, old).drop(LOAD)
            rows = joined_bitmaps(rows) if table == OFFSETS else rows
        # Files of even size, as many as the rows need.
        write_load(rows.hint("rebalance"), f"{tables.folder}/{table}", new)
    if not tables.replace(old, new, _schemas(contract), columns):
        raise ConcurrentChangeError(f"the loads that {new} was made of are no longer current")


def join_loads(spark: SparkSession, out_dir: str, contract: Contract, min_loads: int = 2) -> int:
    """Join the current loads of a contract's table into one; returns how many were joined.

    Loads written with other columns are joined among themselves, so that columns added later can still be filled.
    """
    tables, joined = LoadedTables(spark, out_dir), 0
    alike: dict[tuple, list[str]] = {}
    for name, load in tables.current().loads.items():
        if load["columns"][0] == contract.table:
            alike.setdefault(tuple(load["columns"]), []).append(name)
    for columns, names in alike.items():
        if len(names) >= min_loads:
            _rewrite(tables, contract, list(columns), names, "joined", {})
            joined += len(names)
    return joined


def fill_added_columns(spark: SparkSession, out_dir: str, contract: Contract, records: DataFrame) -> int:
    """Fill columns that were added to the event table in rows stored before, from the records still in the topic.

    Only loads that lack a column of ``contract`` are rewritten; returns their number, which is 0 for a second run.  The routing
    log says which records a load has.  A stored row is told by its values in the columns it has.  Rows with equal
    ones each take the values of one of their records.  A row whose record has gone from the topic, or can't
    be told from one that was erased, keeps NULL.  ``_filled`` lists what was filled.
    """
    tables, rewritten = LoadedTables(spark, out_dir), 0
    lacking: dict[tuple, list[str]] = {}
    for name, load in tables.current().loads.items():
        if load["columns"][0] == contract.table and set(contract.names) - set(load["columns"][1:]):
            lacking.setdefault(tuple(load["columns"]), []).append(name)
    for columns, names in lacking.items():
        had = [n for n in contract.names if n in columns[1:]]
        added = [n for n in contract.names if n not in columns[1:]]
        row_key = F.sha2(F.to_json(F.struct(*[F.col(f"`{n}`") for n in had])), 256) if had else F.lit("")

        stored = tables.read(contract.table, contract.schema, names).drop(LOAD).withColumn("_row", row_key)
        ids = tables.read(ROUTING, ROUTING_SCHEMA, names).where(F.col("destination") == contract.table).select(*RECORD_ID)
        known = records.select(*RECORD_ID, "value").join(ids, RECORD_ID, "left_semi").dropDuplicates(RECORD_ID)
        found = parse(known, contract).select(F.struct(*RECORD_ID).alias("_record"), *[field(n).alias(n) for n in contract.names]).withColumn("_row", row_key)

        found_rows = found.groupBy("_row").agg(F.count("*").alias("n_found"))
        both = stored.groupBy("_row").agg(F.count("*").alias("n_stored")).join(found_rows, "_row", "full").na.fill(0, ["n_stored", "n_found"])
        unclear = broadcast_if_small(both.where("n_found > n_stored").select("_row"))
        left = both.withColumn("n_left", F.when(F.col("n_found") > F.col("n_stored"), F.col("n_stored")).otherwise(F.col("n_stored") - F.col("n_found")))
        kept = stored.join(broadcast_if_small(left.where("n_left > 0").select("_row", "n_left")), "_row").dropDuplicates(["_row"])
        kept = kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_left"))))

        filled = found.join(unclear, "_row", "left_anti")
        events = filled.select(*contract.names).unionByName(kept.select(*contract.names))
        values = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("string").alias("column_value")) for n in added])
        log = filled.select("_record.*", F.inline(F.filter(values, lambda v: v["column_value"].isNotNull())))
        earlier = tables.read(FILLED, FILLED_SCHEMA, names).drop(LOAD)
        _rewrite(tables, contract, [contract.table, *contract.names], names, "filled", {contract.table: events, FILLED: earlier.unionByName(log)})
        rewritten += len(names)
    return rewritten


def erase_rows(spark: SparkSession, out_dir: str, contract: Contract, withdrawn: DataFrame, id_field: str, erased: DataFrame) -> int:
    """Delete the rows of some devices from the event table and the dead-letter table; returns how many loads held any.

    ``withdrawn`` has the devices in column ``id_field``, and ``erased`` their records.  Only loads with such rows are rewritten, so a
    second run changes nothing.  ``_erased`` keeps the records' positions, so that they aren't stored again when they are landed again.
    """
    tables = LoadedTables(spark, out_dir)
    names = [name for name, load in tables.current().loads.items() if load["columns"][0] == contract.table]
    if not names:
        return 0
    devices = broadcast_if_small(withdrawn.select(id_field).distinct())
    events = tables.read(contract.table, contract.schema, names)
    dead = tables.read(DEAD_LETTER_TABLE, DEAD_LETTER_SCHEMA, names)
    dead = parse(dead.withColumn("value_text", F.col("json_data_string")), contract.with_fields((id_field,)))
    dead = dead.withColumn(id_field, field(id_field)).drop("payload", "value_text")
    hit = events.join(devices, id_field, "left_semi").select(LOAD).union(dead.join(devices, id_field, "left_semi").select(LOAD))
    touched = sorted(r[0] for r in hit.distinct().collect())
    alike: dict[tuple, list[str]] = {}
    for name in touched:
        alike.setdefault(tuple(tables.current().loads[name]["columns"]), []).append(name)
    for columns, old in alike.items():
        here = F.col(LOAD).isin(old)
        positions = tables.read(ROUTING, ROUTING_SCHEMA, old).select(*RECORD_ID).join(erased.select(*RECORD_ID), RECORD_ID, "left_semi")
        changed = {
            contract.table: events.where(here).join(devices, id_field, "left_anti").select(*contract.names),
            DEAD_LETTER_TABLE: dead.where(here).join(devices, id_field, "left_anti").drop(id_field, LOAD),
            ERASED: tables.read(ERASED, ERASED_SCHEMA, old).drop(LOAD).unionByName(positions).distinct(),
        }
        _rewrite(tables, contract, list(columns), old, "erased", changed)
    return len(touched)


def consent(text: Column) -> Column:
    """Whether a consent field reads true or false in any case; NULL for anything else."""
    return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)


def devices_without_consent(parsed: DataFrame, id_field: str, consent_field: str) -> DataFrame:
    """Devices whose latest record with a readable consent says no; records are ``parse``d and have their envelope."""
    device, answer = field(id_field), consent(field(consent_field))
    told = parsed.select(device.alias(id_field), answer.alias("answer"), F.struct("timestamp", "partition", "offset").alias("at"))
    told = told.where(F.col(id_field).isNotNull() & (F.trim(id_field) != "") & F.col("answer").isNotNull())
    return told.groupBy(id_field).agg(F.max_by("answer", "at").alias("answer")).where(~F.col("answer")).select(id_field)
