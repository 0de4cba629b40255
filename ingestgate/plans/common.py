"""Inputs shared by the jobs: topic records of a data folder and their contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, contract_for_topic, load_contracts, table_for_topic
from ingestgate.operators.validate import classify, decode, parse
from ingestgate.session import table_path
from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import RECORD_ID, read_topic

EVENT_TOPIC = "appsflyer-s2s"


def topic_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Rows of the ``topic_records`` envelope table, filtered to one topic in the scan."""
    return read_topic(spark, table_path(data_dir, "topic_records"), topic)


def topic_contract(spark: SparkSession, data_dir: str, topic: str) -> Contract:
    """The contract of a topic, from the ``contract_fields`` table; fails before reading records."""
    declared = read_table(spark, data_dir, "contract_fields").where(F.col("table_name") == table_for_topic(topic))
    return contract_for_topic(load_contracts(declared), topic)


def validated(
    spark: SparkSession,
    data_dir: str,
    topic: str = EVENT_TOPIC,
    columns: dict[str, Column] | None = None,
    contract: Contract | None = None,
    fields: tuple[str, ...] | None = (),
) -> DataFrame:
    """One narrow row per distinct record of a topic, after parse and validation.

    Holds ``topic, partition, offset, missing_fields, is_valid`` plus the
    requested ``columns``, which may use ``payload`` fields, ``key_text``,
    ``value_text`` and the envelope.  The parse runs before the de-duplication
    so that the shuffle on the record id carries these few columns only.
    Only the required fields and ``fields`` are parsed (``None`` parses all).
    """
    contract = contract or topic_contract(spark, data_dir, topic)
    if fields is not None:
        contract = contract.with_fields(fields)
    parsed = classify(parse(decode(topic_records(spark, data_dir, topic)), contract), contract)
    extra = [c.alias(n) for n, c in (columns or {}).items()]
    return parsed.select(*RECORD_ID, "missing_fields", "is_valid", *extra).distinct()
