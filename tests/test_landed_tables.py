"""Streams and reruns over topic tables that are files, folders or folders named by URI."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, Field
from ingestgate.operators import payload_profile as P
from ingestgate.operators.validate import decode
from ingestgate.plans import validation
from ingestgate.plans.pipeline_batch import run_batch_validation
from ingestgate.session import fresh_work_dir
from ingestgate.sinks.tables import ROUTING, ValidationWriter
from ingestgate.sources.topics import ENVELOPE_SCHEMA
from ingestgate.streaming import monitors, topics

CONTRACT = Contract("t", (Field("a", "AutoString", True, 1),))


def envelopes(spark, records):
    """Records given as ``(offset, value)``."""
    rows = [(b'"k"', v if v is None else v.encode(), "t", 0, o, dt.datetime(2026, 3, 1), 0, None) for o, v in records]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.fixture(scope="module")
def layouts(spark, sf001, tmp_path_factory):
    """The same tables as single files, as folders, and as folders named by URI."""
    root = tmp_path_factory.mktemp("layouts")
    for name in ("topic_records", "webhook_requests", "allowed_routes", "contract_fields"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return {"file": sf001, "folder": str(root), "uri": root.as_uri()}


@pytest.mark.parametrize(
    "job",
    [
        monitors.ingest_counts_hourly,
        monitors.windowed_outcome_counts,
        topics.source_topic_stream,
    ],
)
def test_streams_read_every_layout(spark, layouts, job):
    results = [job(spark, path) for path in layouts.values()]
    digests = {tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()) for df in results}
    assert len(digests) == 1
    assert next(iter(digests))[0] > 0


def test_a_late_record_with_a_lower_offset_is_validated(spark):
    writer = ValidationWriter(CONTRACT, fresh_work_dir(spark, "late"))
    landed = [(5, '{"a":"x"}'), (6, None)]
    run_batch_validation(spark, envelopes(spark, landed), writer)
    landed += [(3, '{"a":"late"}'), (5, '{"a":"x"}')]
    for _ in range(2):
        run_batch_validation(spark, envelopes(spark, landed), writer)
        routed = spark.read.parquet(writer.path(ROUTING)).select("offset", "destination").collect()
        assert sorted(map(tuple, routed)) == [(3, "t"), (5, "t"), (6, "baddatatable")]


def test_names_and_kinds_as_the_parse_takes_them(spark):
    contract = Contract("t", (Field("a", "AutoString", True, 1), Field("B", "AutoString", False, 2), Field("b", "AutoString", False, 3)))
    values = ['{"a, NaN, b":1}', '{"A":-INF}', '{"a":-NaN}', '{"a":{"x":1,"x":2}}', '{"a":[1],"B":true,"b":"s"}', '{"a":NaN}', '{"c":1,"c":2,"c":3}']
    records = decode(envelopes(spark, list(enumerate(values))))
    unknown = {r.member_name: (r.n_records, r.case_variant_of) for r in P.unknown_members(records, contract).collect()}
    assert unknown["a, NaN, b"] == (1, None)
    assert unknown["A"] == (1, "a")
    assert unknown["c"] == (1, None)
    assert [(r.offset, r.member_name, r.n_occurrences) for r in P.repeated_members(records).collect()] == [(6, "c", 3)]
    contract = Contract("t", (Field("a", "AutoString", True, 1), Field("B", "AutoString", False, 2)))
    spark.conf.set(validation.REPEATED_NAMES, "true")
    try:
        kinds = {(r.field_name, r.json_kind): r.n_records for r in P.field_value_kinds(P.value_kind_codes(records, contract), contract).collect()}
    finally:
        spark.conf.unset(validation.REPEATED_NAMES)
    assert kinds == {("a", "object"): 1, ("a", "array"): 1, ("a", "number"): 1, ("B", "boolean"): 1}
