"""Health checks of topic records: positions, gaps, copies, keys, headers and sizes.

All functions take envelope rows (``key, value, topic, partition, offset,
timestamp, timestampType, headers``); rows landed twice share
``(topic, partition, offset)`` and are identical copies, so each check
projects to the few columns it needs and then drops repeated rows with
``distinct()``: a hash aggregation on narrow keys with no aggregate buffers.

Designed for topics where one partition, key or group of copies holds a
large share of all records: counts use aggregations with a map-side partial
step, windows are bounded by offset blocks, and joins carry digests rather
than payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestgate.functions.text import key_kind, utf8_text
from ingestgate.operators.skew import broadcast_if_small, join_group_value, without_copies
from ingestgate.sources.topics import RECORD_ID

# Offsets per block when looking for gaps: a window never spans more rows than this.
GAP_BLOCK = 1 << 20


def _count() -> Column:
    return F.count(F.lit(1))


def decode_envelope(records: DataFrame) -> DataFrame:
    """One row per record with its key and value decoded as UTF-8 text.

    Copies are dropped by the record id, so a stream keeps ids in its state and no text.
    """
    once = without_copies(records.select(*RECORD_ID, "key", "value"), RECORD_ID)
    return once.select(*RECORD_ID, utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic-partition: offset bounds, record count, absent offsets and time range."""
    ids = records.select(*RECORD_ID, "timestamp")
    per_offset = ids.groupBy(*RECORD_ID).agg(F.min("timestamp").alias("timestamp"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            _count().alias("n_records"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn("n_absent", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
        .select("topic", "partition", "min_offset", "max_offset", "n_records", "n_absent", "first_ts", "last_ts")
    )


def offset_gaps(records: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Each maximal run of absent offsets inside a topic-partition's range.

    Offsets are cut into fixed blocks: gaps inside a block come from a window
    over that block only, and gaps between blocks from a window over the
    per-block bounds, so no task ever holds a whole topic-partition.
    """
    ids = records.select(*RECORD_ID).withColumn("block", F.floor(F.col("offset") / block)).distinct()
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (
        ids.withColumn("prev", F.lag("offset").over(in_block))
        .where(F.col("offset") - F.col("prev") > 1)
        .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    bounds = ids.groupBy("topic", "partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = Window.partitionBy("topic", "partition").orderBy("block")
    between = (
        bounds.withColumn("prev_hi", F.lag("hi").over(across))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(between).withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a canonical text form of every envelope column, NULLs included."""
    canonical = F.to_json(
        F.struct(
            F.base64("key").alias("key"),
            F.base64("value").alias("value"),
            F.col("key").isNull().alias("key_null"),
            F.col("value").isNull().alias("value_null"),
            "topic",
            "partition",
            "offset",
            F.unix_micros("timestamp").alias("timestamp"),
            "timestampType",
            F.transform("headers", lambda h: F.struct(h["key"].alias("k"), F.base64(h["value"]).alias("v"))).alias(
                "headers"
            ),
            F.col("headers").isNull().alias("headers_null"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.sha2(canonical, 256)


def replayed_offsets(records: DataFrame) -> DataFrame:
    """Positions held by two or more rows, and whether all those rows are equal in every column.

    Only a digest of each row is shuffled; the rows are equal when their
    smallest and largest digests agree.
    """
    return (
        records.select(*RECORD_ID, row_digest(records).alias("digest"))
        .groupBy(*RECORD_ID)
        .agg(_count().alias("n_rows"), F.min("digest").alias("lo"), F.max("digest").alias("hi"))
        .where(F.col("n_rows") >= 2)
        .select(*RECORD_ID, "n_rows", (F.col("lo") == F.col("hi")).alias("identical"))
    )


def _copy_group(df: DataFrame) -> list[Column]:
    """Columns that identify a group of copies: topic plus digests of key and value bytes."""
    return [F.col("topic"), F.sha2(F.col("key"), 256).alias("key_digest"), F.sha2(F.col("value"), 256).alias("value_digest")]


def _with_first_copy(records: DataFrame) -> DataFrame:
    """Distinct records with a non-NULL key and value that have copies, each with its group's first record.

    The first of each group comes from an aggregation with a map-side
    partial step; it is joined back with hot groups broadcast, so a group
    holding a large share of records never lands on one task.
    """
    keyed = (
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select(*RECORD_ID, "timestamp", *_copy_group(records))
        .distinct()
    )
    group = ["topic", "key_digest", "value_digest"]
    return join_group_value(keyed, group, F.min(F.struct("partition", "offset", "timestamp")), "first", min_rows=2)


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Records that repeat an earlier record's key and value at another position, with their delay."""
    joined = _with_first_copy(records)
    first = F.col("first")
    is_first = (F.col("partition") == first["partition"]) & (F.col("offset") == first["offset"])
    delay_ms = F.unix_millis("timestamp") - F.unix_millis(first["timestamp"])
    return joined.where(~is_first).select(
        *RECORD_ID,
        first["partition"].alias("first_partition"),
        first["offset"].alias("first_offset"),
        delay_ms.alias("delay_ms"),
    )


def dedupe_retries(records: DataFrame) -> DataFrame:
    """Keep one record per equal (topic, key, value): the smallest (partition, offset); NULL keys or values all kept."""
    distinct = records.distinct()
    dropped = producer_retry_duplicates(records).select(*RECORD_ID)
    return distinct.join(dropped, RECORD_ID, "left_anti")


def key_partition_skew(records: DataFrame) -> DataFrame:
    """Per topic-partition: records, distinct keys, and the heaviest key with its share."""
    ids = records.select(*RECORD_ID, utf8_text("key").alias("key_text")).distinct()
    per_key = ids.groupBy("topic", "partition", "key_text").agg(_count().alias("n"))
    # Heaviest key first, ties to the smallest text: the minimum of (-count, text).
    rank = F.struct((-F.col("n")).alias("neg"), F.col("key_text").alias("k"))
    keyed = F.col("key_text").isNotNull()
    out = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_records"),
        F.count("key_text").alias("n_distinct_keys"),
        F.min(F.when(keyed, rank)).alias("top"),
    )
    top_records = -F.col("top")["neg"]
    return out.select(
        "topic",
        "partition",
        "n_records",
        "n_distinct_keys",
        F.col("top")["k"].alias("top_key_text"),
        top_records.alias("top_key_records"),
        (top_records / F.col("n_records")).alias("top_key_share"),
    )


def hot_key_report(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most records over all topics, with their share of all records.

    One rollup yields per-key counts and the grand total; only the top rows
    and the total row meet in the final (tiny) window.
    """
    ids = records.select(*RECORD_ID, utf8_text("key").alias("key_text")).distinct()
    counts = ids.rollup("key_text").agg(_count().alias("n_records"), F.grouping_id().alias("gid"))
    ranked = (
        counts.where((F.col("gid") == 0) & F.col("key_text").isNotNull())
        .orderBy(F.desc("n_records"), F.asc("key_text"))
        .limit(top)
        .select("key_text", "n_records", F.lit(False).alias("is_total"))
    )
    total = counts.where(F.col("gid") == 1).select("key_text", "n_records", F.lit(True).alias("is_total"))
    both = ranked.unionByName(total)
    everything = Window.partitionBy()
    all_records = F.max(F.when(F.col("is_total"), F.col("n_records"))).over(everything)
    order = Window.partitionBy("is_total").orderBy(F.desc("n_records"), F.asc("key_text"))
    return (
        both.select(
            F.row_number().over(order).alias("rank"), "key_text", "n_records", all_records.alias("n_all"), "is_total"
        )
        .where(~F.col("is_total"))
        .select("rank", "key_text", "n_records", (F.col("n_records") / F.col("n_all")).alias("share"))
    )


def header_key_counts(records: DataFrame) -> DataFrame:
    """Per topic and header name: records carrying it, header entries and entries with a NULL value."""
    ids = records.select(*RECORD_ID, "headers").distinct()
    entries = ids.select(*RECORD_ID, F.explode("headers").alias("h"))
    per_record = entries.groupBy("topic", F.col("h.key").alias("header_key"), "partition", "offset").agg(
        _count().alias("n"), F.count_if(F.col("h.value").isNull()).alias("n_null")
    )
    return per_record.groupBy("topic", "header_key").agg(
        _count().alias("n_records"), F.sum("n").alias("n_headers"), F.sum("n_null").alias("n_null_values")
    )


def payload_size_profile(records: DataFrame) -> DataFrame:
    """Per topic: payload byte sizes (count, NULLs, smallest, largest, mean, total)."""
    ids = records.select(*RECORD_ID, F.octet_length("value").alias("size")).distinct()
    return ids.groupBy("topic").agg(
        _count().alias("n_records"),
        F.count_if(F.col("size").isNull()).alias("n_null_values"),
        F.min("size").cast("bigint").alias("min_bytes"),
        F.max("size").cast("bigint").alias("max_bytes"),
        F.avg("size").alias("avg_bytes"),
        F.sum("size").cast("bigint").alias("total_bytes"),
    )


def tombstones_and_null_keys(records: DataFrame) -> DataFrame:
    """Records with a NULL key or a NULL value (an empty value is not NULL)."""
    flags = records.select(
        *RECORD_ID, F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value")
    )
    return flags.where(F.col("null_key") | F.col("null_value")).distinct()


def key_kind_counts(records: DataFrame) -> DataFrame:
    """Per topic, records by kind of partition key: NULL, fallback, null literal, string, other."""
    kinds = records.select(*RECORD_ID, key_kind(F.col("key"), utf8_text("key")).alias("kind")).distinct()
    return kinds.groupBy("topic").agg(
        _count().alias("n_records"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("null_key", "fallback", "null_literal", "string", "other")],
    )


def consumer_lag(records: DataFrame, positions: DataFrame, queries: list[str]) -> DataFrame:
    """Per stopped query and partition with records: stored position, latest offset and records waiting.

    ``positions`` holds ``query_name, partition, next_offset`` for one topic;
    ``queries`` is the list of query names.  The stored positions cut each
    partition into stretches; records are counted once per stretch, and each
    query adds up the stretches from its position on.
    """
    ids = records.select(*RECORD_ID).distinct()
    cuts = positions.groupBy("partition").agg(F.array_sort(F.collect_set("next_offset")).alias("cuts"))
    passed = F.size(F.filter("cuts", lambda at: at <= F.col("offset")))
    stretches = ids.join(broadcast_if_small(cuts), "partition", "left").groupBy("partition", F.coalesce(passed, F.lit(0)).alias("passed"), "cuts")
    stretches = stretches.agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("latest"))
    per_query = stretches.withColumn("query_name", F.explode(F.array(*[F.lit(q) for q in queries])))
    stored = positions.select("query_name", "partition", "next_offset")
    joined = per_query.join(stored, ["query_name", "partition"], "left")
    pending = F.col("next_offset").isNull() | (F.col("passed") >= F.array_position("cuts", F.col("next_offset")))
    return joined.groupBy("query_name", "partition").agg(
        F.first("next_offset", ignorenulls=True).alias("next_offset"),
        F.max("latest").alias("latest_offset"),
        F.sum(F.when(pending, F.col("n")).otherwise(0)).alias("n_pending"),
    )


def checkpoint_divergence(records: DataFrame, positions: DataFrame, first: str, second: str) -> DataFrame:
    """Per partition: both queries' stored positions and the records only one of them has done."""
    pivot = positions.groupBy("partition").agg(
        F.max(F.when(F.col("query_name") == first, F.col("next_offset"))).alias("a_next"),
        F.max(F.when(F.col("query_name") == second, F.col("next_offset"))).alias("b_next"),
    )
    ids = records.select(*RECORD_ID).distinct()
    joined = ids.join(broadcast_if_small(pivot), "partition", "left")
    done_a = F.coalesce(F.col("offset") < F.col("a_next"), F.lit(False))
    done_b = F.coalesce(F.col("offset") < F.col("b_next"), F.lit(False))
    return joined.groupBy("partition").agg(
        F.first("a_next", ignorenulls=True).alias("a_next"),
        F.first("b_next", ignorenulls=True).alias("b_next"),
        F.count_if(done_a & ~done_b).alias("n_only_a"),
        F.count_if(done_b & ~done_a).alias("n_only_b"),
    )
