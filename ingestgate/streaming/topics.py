"""Streams of topic records: plain reads, resumption from stored positions, and retry de-duplication."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ingestgate.plans.common import EVENT_TOPIC
from ingestgate.session import fresh_work_dir, table_path
from ingestgate.sinks.loads import LOAD, load_id_for, read_if_written, write_load
from ingestgate.sinks.once import each_record_once
from ingestgate.sinks.tables import read_loads
from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import ENVELOPE_SCHEMA, RECORD_ID, resume_from_positions, stream_topic
from ingestgate.streaming.validation import pipeline_name


def _run_to_folder(stream: DataFrame, out_dir: str, name: str) -> None:
    """Drain a stream into a Parquet folder with replay-safe per-batch loads, each record once."""
    checkpoint = f"{out_dir}/_checkpoint_{name}"
    prefix = pipeline_name(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, f"{out_dir}/{name}", load_id_for(prefix, batch_id))

    query = (
        stream.writeStream.foreachBatch(each_record_once(f"{out_dir}/_written_{name}", prefix, write))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_loads(spark, path, schema)


def source_topic_stream(
    spark: SparkSession,
    data_dir: str,
    topic: str = EVENT_TOPIC,
    starting_offsets: str = "latest",
    out_dir: str | None = None,
) -> DataFrame:
    """Stream one topic with headers and deliver each record once; returns what was delivered.

    ``starting_offsets`` applies to Kafka sources ("latest" by default); a
    file stream delivers every file of its folder.  A record landed twice is
    told by its offset, which takes one bit.
    """
    out_dir = out_dir or fresh_work_dir(spark, "topic-stream")
    stream = stream_topic(spark, table_path(data_dir, "topic_records"), topic, starting_offsets=starting_offsets)
    _run_to_folder(stream, out_dir, "records")
    return _read_folder(spark, f"{out_dir}/records", ENVELOPE_SCHEMA).select(*ENVELOPE_SCHEMA.names)


def kafka_starting_offsets(positions: list[Row], topic: str, partitions: list[int]) -> str:
    """``startingOffsets`` JSON for a Kafka stream that resumes at stored positions.

    Kafka needs every partition of the topic listed; one without a stored
    position starts at its earliest offset (``-2``).
    """
    stored = {int(r.partition): int(r.next_offset) for r in positions}
    return json.dumps({topic: {str(p): stored.get(p, -2) for p in sorted(partitions)}})


def positions_before(spark: SparkSession, path: str, load: str, first: DataFrame) -> DataFrame:
    """The positions that the micro-batch before this load committed, or those that the query started from."""
    first = first.select("topic", "partition", "next_offset")
    committed = read_if_written(spark, path)
    if committed is None:
        return first
    earlier = committed.where(F.col(LOAD) < load)
    return first.unionByName(earlier.select("topic", "partition", "next_offset"))


def later_positions(now: DataFrame, before: DataFrame) -> DataFrame:
    """Of each partition that has a position now, the larger of that and all before: late records move no position back."""
    before = before.groupBy("topic", "partition").agg(F.max("next_offset").alias("_before"))
    joined = now.join(before, ["topic", "partition"], "left")
    return joined.select("topic", "partition", F.greatest("next_offset", "_before").alias("next_offset"))


def stream_checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    topic: str = EVENT_TOPIC,
    query_names: tuple[str, ...] = ("good_data", "bad_data"),
    out_dir: str | None = None,
) -> DataFrame:
    """Restart each stopped query from its stored positions; the records each one processes.

    Every query runs as its own stream with its own checkpoint; after each
    micro-batch it records the processed ids and commits its new positions
    (``query_name, topic, partition, next_offset, batch_id, committed_at``).
    """
    out_dir = out_dir or fresh_work_dir(spark, "resume")
    stored = read_table(spark, data_dir, "checkpoint_offsets").where(F.col("topic") == topic)
    running = []
    for name in query_names:
        positions = stored.where(F.col("query_name") == name)
        stream = stream_topic(spark, table_path(data_dir, "topic_records"), topic)
        pending = resume_from_positions(stream, positions)
        checkpoint = f"{out_dir}/_checkpoint_{name}"
        prefix = pipeline_name(checkpoint)

        def write(batch: DataFrame, batch_id: int, name: str = name, prefix: str = prefix, positions: DataFrame = positions) -> None:
            load = load_id_for(prefix, batch_id)
            processed = batch.select(*RECORD_ID)
            write_load(processed, f"{out_dir}/processed/query_name={name}", load)
            committed = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            committed = later_positions(committed, positions_before(spark, f"{out_dir}/positions/query_name={name}", load, positions))
            committed = committed.select(
                "topic",
                "partition",
                "next_offset",
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                F.current_timestamp().alias("committed_at"),
            )
            write_load(committed, f"{out_dir}/positions/query_name={name}", load)

        running.append(
            pending.writeStream.foreachBatch(each_record_once(f"{out_dir}/_written_{name}", prefix, write))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    for query in running:
        query.awaitTermination()
    return _read_folder(
        spark, f"{out_dir}/processed", "query_name string, topic string, partition int, offset bigint"
    ).select("query_name", *RECORD_ID)


def copy_group_key() -> F.Column:
    """Copies share topic, key bytes and value bytes; a record with a NULL key or value is its own group."""
    keyed = F.col("key").isNotNull() & F.col("value").isNotNull()
    digest = F.sha2(F.concat(F.sha2("key", 256), F.lit(":"), F.sha2("value", 256)), 256)
    own = F.concat(F.lit("r:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"))
    return F.when(keyed, digest).otherwise(own)


def dedupe_retries_batch(batch: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Of one micro-batch, the first record of each copy group not seen before, and the groups to remember.

    The first of a group is its smallest (partition, offset), found by an
    aggregation with a map-side partial step, so a group with many copies is
    combined before the shuffle.
    """
    distinct = batch.distinct().withColumn("gk", copy_group_key())
    firsts = distinct.groupBy("topic", "gk").agg(F.min(F.struct("partition", "offset")).alias("first"))
    if seen is not None:
        firsts = firsts.join(seen, ["topic", "gk"], "left_anti")
    # The kept record is its group's first: join on that record's unique id,
    # not on the group, so a group with many copies costs nothing extra.
    first_ids = firsts.select("topic", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"))
    kept = distinct.join(first_ids, RECORD_ID, "left_semi")
    return kept.drop("gk"), firsts.select("topic", "gk")


def stream_dedupe_retries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pass on one record per equal (topic, key, value), dropping later copies; NULL keys or values all pass.

    Groups already passed on are remembered in a ``_seen`` table (one digest
    per group), which each micro-batch anti-joins; a retried batch ignores
    its own earlier entries, so its output is the same.
    """
    out_dir = out_dir or fresh_work_dir(spark, "dedupe")
    checkpoint = f"{out_dir}/_checkpoint"
    prefix = pipeline_name(checkpoint)
    seen_path = f"{out_dir}/_seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        load = load_id_for(prefix, batch_id)
        seen = read_if_written(spark, seen_path)
        seen = None if seen is None else seen.where(F.col(LOAD) < load).drop(LOAD)
        kept, groups = dedupe_retries_batch(batch, seen)
        write_load(kept.select("key", "value", "topic", "partition", "offset", "timestamp"), f"{out_dir}/kept", load)
        write_load(groups, seen_path, load)

    stream = stream_topic(spark, table_path(data_dir, "topic_records"))
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return _read_folder(
        spark,
        f"{out_dir}/kept",
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    ).select("key", "value", "topic", "partition", "offset", "timestamp")


SOURCE_TOPIC_STREAM_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM topic_records WHERE topic = 'appsflyer-s2s'
"""

STREAM_CHECKPOINT_RESUME_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE topic = 'appsflyer-s2s'),
q AS (SELECT * FROM (VALUES ('good_data'), ('bad_data')) AS v(query_name))
SELECT q.query_name, r.topic, r."partition", r."offset"
FROM q CROSS JOIN r
LEFT JOIN checkpoint_offsets c ON c.query_name = q.query_name AND c.topic = r.topic AND c."partition" = r."partition"
WHERE c.next_offset IS NULL OR r."offset" >= c.next_offset
"""

STREAM_DEDUPE_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
           FROM topic_records),
f AS (SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn
      FROM r WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM f WHERE rn = 1
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp" FROM r WHERE key IS NULL OR value IS NULL
"""
