"""Topic-health jobs over the ``topic_records`` table of a data folder.

Each ``*_SQL`` constant states, in DuckDB SQL over the same tables, what the
job next to it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.operators import topic_health as H
from ingestgate.operators.ingest import partition_for_key
from ingestgate.operators.payload_profile import repeated_members
from ingestgate.operators.validate import decode
from ingestgate.plans.common import EVENT_TOPIC, topic_records
from ingestgate.operators.skew import broadcast_if_small, without_copies
from ingestgate.plans.ingest import topic_partitions
from ingestgate.session import fresh_work_dir
from ingestgate.sinks.topics import write_topics
from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import RECORD_ID

# The two stopped queries of the validation job: event table and dead-letter table.
GOOD_QUERY, BAD_QUERY = "good_data", "bad_data"


def source_topic_batch(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Bounded read of one topic, earliest to latest, headers included; a record landed twice appears once."""
    return without_copies(topic_records(spark, data_dir, topic), RECORD_ID)


SOURCE_TOPIC_BATCH_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM topic_records WHERE topic = 'appsflyer-s2s'
"""


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's binary key and value as UTF-8 text."""
    return H.decode_envelope(topic_records(spark, data_dir))


DECODE_ENVELOPE_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text
FROM topic_records
"""


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic-partition: earliest and latest offsets, count, absent offsets and time range."""
    return H.partition_offset_ranges(topic_records(spark, data_dir))


PARTITION_OFFSET_RANGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS n_records,
       max("offset") - min("offset") + 1 - count(*) AS n_absent,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY topic, "partition"
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of absent offsets inside a topic-partition's range."""
    return H.offset_gaps(topic_records(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM r)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM l WHERE "offset" - prev > 1
"""


def replayed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions landed more than once, and whether the copies are identical."""
    return H.replayed_offsets(topic_records(spark, data_dir))


REPLAYED_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_rows,
       count(DISTINCT {'k': key, 'v': value, 'ts': "timestamp", 'tt': timestampType, 'h': headers}) = 1 AS identical
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating an earlier record's key and value at another position, with the delay."""
    return H.producer_retry_duplicates(topic_records(spark, data_dir))


PRODUCER_RETRY_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_records
           WHERE key IS NOT NULL AND value IS NOT NULL),
f AS (SELECT *, first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
             first_value("timestamp") OVER w AS first_ts
      FROM r WINDOW w AS (PARTITION BY topic, key, value ORDER BY "partition", "offset"))
SELECT topic, "partition", "offset", first_partition, first_offset,
       CAST(epoch_ms("timestamp") - epoch_ms(first_ts) AS BIGINT) AS delay_ms
FROM f WHERE NOT ("partition" = first_partition AND "offset" = first_offset)
"""


def key_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic-partition: records, distinct keys and the heaviest key's share."""
    return H.key_partition_skew(topic_records(spark, data_dir))


KEY_PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key_text FROM topic_records),
k AS (SELECT topic, "partition", key_text, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT topic, "partition", key_text, n,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key_text) AS rk
      FROM k WHERE key_text IS NOT NULL),
a AS (SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS n_records, count(key_text) AS n_distinct_keys FROM k GROUP BY ALL)
SELECT a.topic, a."partition", a.n_records, a.n_distinct_keys, t.key_text AS top_key_text, t.n AS top_key_records,
       t.n / a.n_records AS top_key_share
FROM a LEFT JOIN t ON t.topic = a.topic AND t."partition" = a."partition" AND t.rk = 1
"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keys with the most records over all topics, with their share of all records."""
    return H.hot_key_report(topic_records(spark, data_dir), top=10)


HOT_KEY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key_text FROM topic_records),
k AS (SELECT key_text, count(*) AS n_records FROM r WHERE key_text IS NOT NULL GROUP BY key_text)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, key_text) AS INTEGER) AS rank, key_text, n_records,
       n_records / (SELECT count(*) FROM r) AS share
FROM k ORDER BY rank LIMIT 10
"""


def header_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and header name: records carrying it, entries, and entries with a NULL value."""
    return H.header_key_counts(topic_records(spark, data_dir))


HEADER_KEY_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", headers FROM topic_records),
e AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM r)
SELECT topic, h.key AS header_key, count(DISTINCT ("partition", "offset")) AS n_records, count(*) AS n_headers,
       count(*) FILTER (WHERE h.value IS NULL) AS n_null_values
FROM e GROUP BY ALL
"""


def payload_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: payload byte sizes."""
    return H.payload_size_profile(topic_records(spark, data_dir))


PAYLOAD_SIZE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, octet_length(value) AS size FROM topic_records)
SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE size IS NULL) AS n_null_values,
       CAST(min(size) AS BIGINT) AS min_bytes, CAST(max(size) AS BIGINT) AS max_bytes, avg(size) AS avg_bytes,
       CAST(sum(size) AS BIGINT) AS total_bytes
FROM r GROUP BY topic
"""


def tombstones_and_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key or value is NULL, which the dead-letter table cannot store as is."""
    return H.tombstones_and_null_keys(topic_records(spark, data_dir))


TOMBSTONES_AND_NULL_KEYS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key IS NULL AS null_key, value IS NULL AS null_value
FROM topic_records WHERE key IS NULL OR value IS NULL
"""


def key_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, records by the kind of partition key they carry."""
    return H.key_kind_counts(topic_records(spark, data_dir))


KEY_KIND_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key, decode(key) AS k FROM topic_records)
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE k = '"no bundle id"') AS n_fallback,
       count(*) FILTER (WHERE k = 'null') AS n_null_literal,
       count(*) FILTER (WHERE k LIKE '"%' AND k <> '"no bundle id"') AS n_string,
       count(*) FILTER (WHERE key IS NOT NULL AND k NOT LIKE '"%' AND k <> 'null') AS n_other
FROM r GROUP BY topic
"""


def _positions(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_table(spark, data_dir, "checkpoint_offsets").where(F.col("topic") == topic)


def query_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of all queries with stored positions, which are a matter of configuration."""
    names = read_table(spark, data_dir, "checkpoint_offsets").select("query_name").distinct()
    return sorted(r.query_name for r in names.collect())


def consumer_lag(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """For each stopped query and partition: stored position, latest offset and records waiting."""
    return H.consumer_lag(topic_records(spark, data_dir, topic), _positions(spark, data_dir, topic), query_names(spark, data_dir))


CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'appsflyer-s2s'),
q AS (SELECT DISTINCT query_name FROM checkpoint_offsets),
p AS (SELECT "partition", max("offset") AS latest_offset FROM r GROUP BY 1),
c AS (SELECT query_name, "partition", next_offset FROM checkpoint_offsets WHERE topic = 'appsflyer-s2s'),
g AS (SELECT q.query_name, p."partition", p.latest_offset FROM q CROSS JOIN p)
SELECT g.query_name, g."partition", c.next_offset, g.latest_offset,
       (SELECT count(*) FROM r WHERE r."partition" = g."partition"
          AND (c.next_offset IS NULL OR r."offset" >= c.next_offset)) AS n_pending
FROM g LEFT JOIN c ON c.query_name = g.query_name AND c."partition" = g."partition"
"""


def checkpoint_divergence(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Stored positions of the event-table and dead-letter queries, and records only one has done."""
    out = H.checkpoint_divergence(
        topic_records(spark, data_dir, topic), _positions(spark, data_dir, topic), GOOD_QUERY, BAD_QUERY
    )
    return out.select(
        "partition",
        F.col("a_next").alias("good_next_offset"),
        F.col("b_next").alias("bad_next_offset"),
        F.col("n_only_a").alias("n_only_good"),
        F.col("n_only_b").alias("n_only_bad"),
    )


CHECKPOINT_DIVERGENCE_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'appsflyer-s2s'),
g AS (SELECT "partition", next_offset FROM checkpoint_offsets WHERE topic = 'appsflyer-s2s' AND query_name = 'good_data'),
b AS (SELECT "partition", next_offset FROM checkpoint_offsets WHERE topic = 'appsflyer-s2s' AND query_name = 'bad_data')
SELECT r."partition", any_value(g.next_offset) AS good_next_offset, any_value(b.next_offset) AS bad_next_offset,
       count(*) FILTER (WHERE coalesce(r."offset" < g.next_offset, false) AND NOT coalesce(r."offset" < b.next_offset, false)) AS n_only_good,
       count(*) FILTER (WHERE coalesce(r."offset" < b.next_offset, false) AND NOT coalesce(r."offset" < g.next_offset, false)) AS n_only_bad
FROM r LEFT JOIN g ON g."partition" = r."partition" LEFT JOIN b ON b."partition" = r."partition"
GROUP BY r."partition"
"""

def topic_retention_gap(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Per topic-partition, records that the broker has deleted, and those of them that each query had not read yet."""
    broker = read_table(spark, data_dir, "broker_positions").where(F.col("topic") == topic).select("topic", "partition", "log_start_offset")
    stored = _positions(spark, data_dir, topic)
    for query, name in ((GOOD_QUERY, "good"), (BAD_QUERY, "bad")):
        read = stored.where(F.col("query_name") == query).select("topic", "partition", F.col("next_offset").alias(name))
        broker = broker.join(read, ["topic", "partition"], "left")
    expired = topic_records(spark, data_dir, topic).select(*RECORD_ID).join(broadcast_if_small(broker), ["topic", "partition"])
    expired = expired.where("offset < log_start_offset").distinct()
    unread = [F.count_if(F.col(name).isNull() | (F.col("offset") >= F.col(name))).alias(f"n_lost_{name}") for name in ("good", "bad")]
    counts = expired.groupBy("topic", "partition").agg(F.count("*").alias("n_expired"), *unread)
    return broker.select("topic", "partition").join(counts, ["topic", "partition"], "left").na.fill(0)


TOPIC_RETENTION_GAP_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
b AS (SELECT b.*, g.next_offset AS good, d.next_offset AS bad FROM broker_positions b
      LEFT JOIN checkpoint_offsets g ON g.topic = b.topic AND g."partition" = b."partition" AND g.query_name = 'good_data'
      LEFT JOIN checkpoint_offsets d ON d.topic = b.topic AND d."partition" = b."partition" AND d.query_name = 'bad_data'
      WHERE b.topic = 'appsflyer-s2s')
SELECT b.topic, b."partition", count(r."offset") AS n_expired,
       count(r."offset") FILTER (WHERE good IS NULL OR r."offset" >= good) AS n_lost_good,
       count(r."offset") FILTER (WHERE bad IS NULL OR r."offset" >= bad) AS n_lost_bad
FROM b LEFT JOIN r ON r.topic = b.topic AND r."partition" = b."partition" AND r."offset" < b.log_start_offset
GROUP BY b.topic, b."partition"
"""

ROUTE_TO_TABLE_SQL = """
WITH t AS (SELECT topic, count(DISTINCT ("partition", "offset")) AS n_records FROM topic_records GROUP BY topic)
SELECT topic, replace(topic, '-', '') AS table_name,
       EXISTS (SELECT 1 FROM contract_fields c WHERE c.table_name = replace(t.topic, '-', '')) AS has_contract, n_records
FROM t
"""

PARSE_TYPED_COLUMNS_SQL = """
SELECT table_name, field_name, ordinal,
       CASE declared_type WHEN 'Integer' THEN 'INT' WHEN 'Float' THEN 'DOUBLE' WHEN 'Date' THEN 'DATE'
            WHEN 'DateTime' THEN 'TIMESTAMP' WHEN 'Boolean' THEN 'BOOLEAN' ELSE 'STRING' END AS column_type,
       required
FROM contract_fields WHERE NOT primary_key
"""

def repeated_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of any topic whose JSON value names one top-level member more than once."""
    return repeated_members(decode(topic_records(spark, data_dir)))


JOBS = (
    source_topic_batch,
    decode_envelope,
    partition_offset_ranges,
    offset_gaps,
    replayed_offsets,
    producer_retry_duplicates,
    key_partition_skew,
    hot_key_report,
    header_key_counts,
    payload_size_profile,
    tombstones_and_null_keys,
    key_kind_counts,
    consumer_lag,
    checkpoint_divergence,
    repeated_member_names,
)


def sink_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every record once to a topic folder of the same name, keeping equal keys in one partition; read back.

    The destination partition comes from the key bytes; records without a key
    keep their source partition.
    """
    out_dir = out_dir or fresh_work_dir(spark, "publish")
    records = without_copies(topic_records(spark, data_dir).select(*RECORD_ID, "key", "value"), RECORD_ID)
    sized = records.join(broadcast_if_small(topic_partitions(spark, data_dir)), "topic", "left")
    target = F.when(F.col("key").isNull(), F.col("partition")).otherwise(
        partition_for_key(F.col("key"), F.col("n_partitions"))
    )
    write_topics(sized.select("topic", "key", "value", target.alias("partition")), out_dir)
    return spark.read.parquet(f"{out_dir}/records").select("topic", "key", "value", "partition")
