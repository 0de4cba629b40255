"""Continuously updated monitoring tables: hourly request counts and hourly validation outcomes.

Each micro-batch adds its own counts as one load, in place of what an earlier attempt wrote, and readers add the loads up.  So a row counts
however late it arrives, the stream has no state, and no reader finds the table half written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestgate.functions.times import event_timestamp, seconds_between, utc_date, utc_hour_start
from ingestgate.operators import ingest as I
from ingestgate.operators.validate import classify, decode, field, parse
from ingestgate.plans.common import EVENT_TOPIC, topic_contract
from ingestgate.plans.ingest import DEFAULT_TOPIC_PARTITIONS
from ingestgate.plans.stored import DEVICE_SKETCH_BITS
from ingestgate.session import fresh_work_dir, table_path
from ingestgate.sinks.loads import load_id_for, write_load
from ingestgate.sinks.once import each_record_once
from ingestgate.sinks.topics import start_publish
from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import stream_files, stream_topic
from ingestgate.streaming.validation import pipeline_name

# Values kept of a lateness sketch: quantiles are within about 0.3% of their rank.
LATENESS_SKETCH_SIZE = 1000

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, path string, body string"


def start_counting(rows: DataFrame, count: Callable[[DataFrame], DataFrame], out_dir: str, trigger: dict | None = None, records: bool = False) -> StreamingQuery:
    """Add up ``count`` of each micro-batch in ``<out_dir>/table``; topic ``records`` that were landed twice count once."""
    checkpoint = f"{out_dir}/_checkpoint"
    prefix = pipeline_name(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(count(batch), f"{out_dir}/table", load_id_for(prefix, batch_id))

    run = each_record_once(f"{out_dir}/_written", prefix, write) if records else write
    return rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def added_up(spark: SparkSession, out_dir: str, keys: list[str], counts: list[str]) -> DataFrame:
    """The monitoring table as it is now."""
    table = spark.read.parquet(f"{out_dir}/table")
    return table.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def hourly_request_counts(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Admitted requests per topic and UTC hour of receipt."""
    admitted = I.admit_objects(I.admit_routes(requests, routes))
    hour = F.window("received_at", "1 hour")
    return admitted.groupBy("topic", hour.alias("w")).agg(F.count(F.lit(1)).alias("n_requests")).select(
        "topic", F.col("w.start").alias("window_start"), "n_requests"
    )


def ingest_counts_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the webhook requests and keep admitted requests per topic per hour of receipt."""
    out_dir = out_dir or fresh_work_dir(spark, "hourly-requests")
    requests = stream_files(spark, table_path(data_dir, "webhook_requests"), REQUEST_SCHEMA)
    routes = read_table(spark, data_dir, "allowed_routes")
    start_counting(requests, lambda batch: hourly_request_counts(batch, routes), out_dir).awaitTermination()
    return added_up(spark, out_dir, ["topic", "window_start"], ["n_requests"])


def publish_requests_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish admitted requests to their topics as they arrive; equal keys share a partition."""
    out_dir = out_dir or fresh_work_dir(spark, "publish")
    requests = stream_files(spark, table_path(data_dir, "webhook_requests"), REQUEST_SCHEMA)
    records = I.encode_envelope(I.admit_objects(I.admit_routes(requests, read_table(spark, data_dir, "allowed_routes"))))
    records = records.withColumn("partition", I.partition_for_key(F.col("key"), DEFAULT_TOPIC_PARTITIONS))
    start_publish(records, f"{out_dir}/topics", f"{out_dir}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/topics/records").select("request_id", "topic", "partition", "offset", "key", "value")


def hourly_outcomes(classified: DataFrame) -> DataFrame:
    """Accepted and quarantined records per UTC hour of record time."""
    hour = F.window("timestamp", "1 hour")
    return classified.groupBy(hour.alias("w")).agg(
        F.count_if(F.col("is_valid")).alias("n_accepted"), F.count_if(~F.col("is_valid")).alias("n_quarantined")
    ).select(F.col("w.start").alias("window_start"), "n_accepted", "n_quarantined")


def windowed_outcome_counts(
    spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Streaming quality monitor: valid and invalid records per hour of record time."""
    out_dir = out_dir or fresh_work_dir(spark, "hourly-outcomes")
    contract = topic_contract(spark, data_dir, topic).with_fields(())
    stream = stream_topic(spark, table_path(data_dir, "topic_records"), topic)

    def outcomes(batch: DataFrame) -> DataFrame:
        return hourly_outcomes(classify(parse(decode(batch), contract), contract))

    start_counting(stream, outcomes, out_dir, records=True).awaitTermination()
    return added_up(spark, out_dir, ["window_start"], ["n_accepted", "n_quarantined"])


def hourly_figures(parsed: DataFrame) -> DataFrame:
    """Per topic and UTC hour of record time: valid events, and sketches of their devices and of their lateness in seconds.

    Figures of different hours and batches can be joined, as long as each record is in one of them.
    """
    at, late = F.col("timestamp"), seconds_between(F.col("timestamp"), event_timestamp(field("event_time")))
    hours = parsed.where("is_valid").groupBy("topic", utc_hour_start(at).alias("window_start"))
    return hours.agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg(field("appsflyer_id"), DEVICE_SKETCH_BITS).alias("devices"),
        F.kll_sketch_agg_double(late, LATENESS_SKETCH_SIZE).alias("lateness"),
    )


def figures_by(figures: DataFrame, *span: Column | str) -> DataFrame:
    """Events, distinct devices and lateness quantiles of any span of hours, from the stored figures alone."""
    joined = figures.groupBy(*span).agg(
        F.sum("n_events").alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices"),
        F.kll_merge_agg_double("lateness").alias("lateness"),
    )
    known = F.kll_sketch_get_n_double("lateness") > 0
    quantiles = [F.when(known, F.kll_sketch_get_quantile_double("lateness", F.lit(q / 100))).alias(f"p{q}") for q in (50, 90, 99)]
    return joined.select(*[c for c in joined.columns if c != "lateness"], *quantiles)


def daily_event_figures(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC, out_dir: str | None = None) -> DataFrame:
    """Stream a topic into stored hourly figures, and read from these the events, devices and lateness of each day."""
    out_dir = out_dir or fresh_work_dir(spark, "figures")
    contract = topic_contract(spark, data_dir, topic).with_fields(("appsflyer_id", "event_time"))
    stream = stream_topic(spark, table_path(data_dir, "topic_records"), topic)

    def figures(batch: DataFrame) -> DataFrame:
        return hourly_figures(classify(parse(decode(batch), contract), contract))

    start_counting(stream, figures, out_dir, records=True).awaitTermination()
    return figures_by(spark.read.parquet(f"{out_dir}/table"), "topic", utc_date(F.col("window_start")).alias("record_date"))
