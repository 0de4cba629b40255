"""Stored positions, lag and retries on rows written by hand."""

import datetime as dt

from ingestgate.operators.topic_health import checkpoint_divergence, consumer_lag
from ingestgate.sources.topics import ENVELOPE_SCHEMA, stream_topic
from ingestgate.streaming.topics import resume_from_positions

# Partition 0 holds offsets 10, 11 and 14 (11 landed twice), partition 1 holds 5, partition 2 holds 7.
LANDED = [(0, 10), (0, 11), (0, 11), (0, 14), (1, 5), (2, 7)]
POSITIONS = [("good", 0, 11), ("bad", 0, 15), ("good", 1, 5)]


def records(spark, ids):
    return spark.createDataFrame([(None, b"{}", "t", p, o, dt.datetime(2026, 3, 1), 0, None) for p, o in ids], ENVELOPE_SCHEMA)


def positions(spark):
    return spark.createDataFrame(POSITIONS, "query_name string, partition int, next_offset long")


def test_lag_of_each_query_and_partition(spark):
    rows = consumer_lag(records(spark, LANDED), positions(spark), ["bad", "good"]).collect()
    assert {(r.query_name, r.partition): (r.next_offset, r.latest_offset, r.n_pending) for r in rows} == {
        ("good", 0): (11, 14, 2),
        ("good", 1): (5, 5, 1),
        ("good", 2): (None, 7, 1),
        ("bad", 0): (15, 14, 0),
        ("bad", 1): (None, 5, 1),
        ("bad", 2): (None, 7, 1),
    }


def test_records_that_one_query_has_done_and_the_other_not(spark):
    rows = checkpoint_divergence(records(spark, LANDED), positions(spark), "good", "bad").collect()
    assert {r.partition: (r.n_only_a, r.n_only_b) for r in rows} == {0: (0, 2), 1: (0, 0), 2: (0, 0)}


def test_a_stopped_stream_goes_on_where_it_was(spark, tmp_path):
    landed, seen = str(tmp_path / "landed"), []

    def run():
        stored = positions(spark).where("query_name = 'good'")
        pending = resume_from_positions(stream_topic(spark, landed, "t"), stored).dropDuplicates(["partition", "offset"])
        writer = pending.writeStream.foreachBatch(lambda batch, _: seen.extend((r.partition, r.offset) for r in batch.collect()))
        writer.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()

    records(spark, LANDED).write.parquet(landed)
    run()
    assert sorted(seen) == [(0, 11), (0, 14), (1, 5), (2, 7)]
    records(spark, [(0, 14), (0, 15), (0, 3)]).write.mode("append").parquet(landed)
    run()
    assert sorted(seen) == [(0, 11), (0, 14), (0, 15), (1, 5), (2, 7)]
