"""One bounded run of the validation job over everything in a topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.contracts import load_contracts, table_for_topic
from ingestgate.plans.common import EVENT_TOPIC, topic_contract, topic_records
from ingestgate.plans.ingest import collect_requests_to_topics
from ingestgate.session import fresh_work_dir
from ingestgate.sinks.tables import ValidationWriter, read_routing
from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import read_topic


def run_batch_validation(spark: SparkSession, records: DataFrame, writer: ValidationWriter) -> None:
    """Validate every record not yet written to ``writer``'s tables.

    A record that lands late with a lower offset is validated too, and a rerun without new records adds no row.
    """
    writer.write(records, "batch")


def batch_validate_split(
    spark: SparkSession,
    data_dir: str,
    topic: str = EVENT_TOPIC,
    out_dir: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Validate a whole topic once: event table, dead-letter table, and each record's destination.

    A topic without a contract fails before any record is read.  Returns the
    routing log (``topic, partition, offset, destination``) read back from the output.
    """
    contract = topic_contract(spark, data_dir, topic)
    out_dir = out_dir or fresh_work_dir(spark, "batch-validate")
    writer = ValidationWriter(contract, out_dir, now)
    run_batch_validation(spark, topic_records(spark, data_dir, topic), writer)
    return read_routing(spark, out_dir)


def webhooks_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole way of webhook requests: into topics, through validation, into tables; and where each request ends.

    The request id is the record's offset, which leads from the routing log back to the request.  A rerun on
    the same folder writes nothing twice.
    """
    out_dir = out_dir or fresh_work_dir(spark, "webhooks")
    requests, routes = read_table(spark, data_dir, "webhook_requests"), read_table(spark, data_dir, "allowed_routes")
    sent = collect_requests_to_topics(spark, data_dir, f"{out_dir}/topics").select("request_id", "topic")
    contracts = load_contracts(read_table(spark, data_dir, "contract_fields").unionByName(read_table(spark, data_dir, "store_contract_fields")))
    records = read_topic(spark, f"{out_dir}/topics/records")
    for topic in sorted(r.path for r in routes.select("path").distinct().collect()):
        contract = contracts.get(table_for_topic(topic))
        if contract:
            run_batch_validation(spark, records.where(F.col("topic") == topic), ValidationWriter(contract, f"{out_dir}/tables"))
    routed = read_routing(spark, f"{out_dir}/tables").select(F.col("offset").alias("request_id"), "topic", "destination")
    ended = sent.join(routed, ["request_id", "topic"], "left").withColumn("destination", F.coalesce("destination", F.lit("no contract")))
    refused = requests.select("request_id").join(sent, "request_id", "left_anti")
    return ended.unionByName(refused.select("request_id", F.lit(None).cast("string").alias("topic"), F.lit("refused").alias("destination")))
