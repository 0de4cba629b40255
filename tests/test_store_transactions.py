import os

import pytest
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, Field, MissingContractError
from ingestgate.operators.validate import classify, decode, destination, parse
from ingestgate.plans.validation import validate_store_transactions, validate_topics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_store_record_gets_one_destination(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = validate_store_transactions(spark, data_dir)
    records = spark.read.parquet(f"{data_dir}/topic_records.parquet").where(
        F.col("topic").isin("google-play-store-transaction", "apple-store-transaction")
    )
    assert out.count() == records.select("topic", "partition", "offset").distinct().count()
    assert out.select("topic", "partition", "offset").distinct().count() == out.count()
    bad = out.where(F.col("destination") == "baddatatable")
    assert bad.where(F.col("missing_fields") == "").count() == 0
    assert out.where(F.col("destination") != "baddatatable").where(F.col("missing_fields") != "").count() == 0


def test_topics_share_one_pass_and_keep_their_own_contracts(spark, capsys):
    def contract(table, *fields):
        return Contract(table, tuple(Field(n, kind, required, i) for i, (n, kind, required) in enumerate(fields)))

    contracts = {
        "a1": contract("a1", ("n", "Integer", True), ("x", "AutoString", True), ("y", "AutoString", False)),
        "b": contract("b", ("n", "AutoString", True), ("when", "Date", True)),
        "c": contract("c", ("x", "AutoString", False)),
    }
    values = ['{"n":1,"x":""}', '{"n":"1","x":"s","when":"2026-03-01"}', "{'n':3000000000,'x':{}} tail", '{"n":null,"when":5}', "[1]", "", None]
    rows = [(t, 0, i, None if v is None else v.encode()) for t in ("a-1", "b", "c", "other") for i, v in enumerate(values)] + [("b", 0, 0, values[0].encode())]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn("key", F.lit(b"k"))
    got = validate_topics(records, contracts, ["a-1", "b", "c"])
    got.explain()
    assert capsys.readouterr().out.count("Scan ") == 2  # the records and the contracts
    expected = []
    for topic, one in (("a-1", contracts["a1"]), ("b", contracts["b"]), ("c", contracts["c"])):
        alone = classify(parse(decode(records.where(F.col("topic") == topic)), one), one)
        expected += alone.select("topic", "partition", "offset", F.lit(one.table), destination(one), "missing_fields").distinct().collect()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected))
    with pytest.raises(MissingContractError):
        validate_topics(records, contracts, ["other"])
