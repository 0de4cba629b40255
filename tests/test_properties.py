"""Properties of validation over generated payloads: a split of the input, independent of partitioning."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, Field
from ingestgate.operators.validate import accepted, classify, decode, parse, quarantined
from ingestgate.sources.topics import ENVELOPE_SCHEMA

CONTRACT = Contract(
    "t",
    (
        Field("id", "AutoString", True, 1),
        Field("n", "Integer", True, 2),
        Field("note", "AutoString", False, 3),
    ),
)

values = st.one_of(st.none(), st.integers(-5, 5), st.text(max_size=4), st.booleans(), st.lists(st.integers(), max_size=2))
objects = st.dictionaries(st.sampled_from(["id", "n", "note", "ID", "extra"]), values, max_size=4).map(json.dumps)
# Made-up broken payloads for the test: truncated, non-object and blank values.
broken = st.sampled_from(["", "  ", "[1]", "42", "null", '{"id": "x",', "{'id': 'q', 'n': 1}", '{"id": "x", "n": 1} tail'])
payloads = st.lists(st.one_of(objects, broken, st.none()), min_size=1, max_size=30)


def frame(spark, rows):
    t0 = dt.datetime(2026, 3, 1)
    data = [(b'"k"', None if v is None else v.encode(), "t", i % 3, i, t0, 0, None) for i, v in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=payloads)
def test_accepted_and_quarantined_split_the_input(spark, rows):
    classified = classify(parse(decode(frame(spark, rows)), CONTRACT), CONTRACT).cache()
    n_good = accepted(classified, CONTRACT).count()
    n_bad = quarantined(classified, dt.datetime(2026, 3, 2)).count()
    assert n_good + n_bad == len(rows)
    expected_good = 0
    for v in rows:
        try:
            obj = json.loads(v) if v is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("id"), str) and type(obj.get("n")) is int:
            expected_good += 1
    # Spark also reads single-quoted objects and ignores trailing text, so it may accept more.
    assert n_good >= expected_good
    classified.unpersist()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=payloads, parts=st.integers(1, 7))
def test_result_does_not_depend_on_partitioning(spark, rows, parts):
    base = frame(spark, rows)
    one = classify(parse(decode(base.coalesce(1)), CONTRACT), CONTRACT)
    many = classify(parse(decode(base.repartition(parts, F.rand(7))), CONTRACT), CONTRACT)
    key = ["offset", "missing_fields", "is_valid"]
    assert sorted(map(tuple, one.select(key).collect())) == sorted(map(tuple, many.select(key).collect()))
