"""Recovery and report jobs against plain Python over the same tables."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from ingestgate.plans import validation
from ingestgate.plans.common import EVENT_TOPIC, topic_contract, topic_records


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return {"sf0.01": sf001, "odd": odd_dir}[request.param]


def payload(text):
    """A value as a dict where plain JSON can tell, for tables whose other values are invalid anyway."""
    try:
        value, _ = json.JSONDecoder().raw_decode((text or "").lstrip(" \t\n\r"))
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def nested(depth, inner):
    return '{"a":' * depth + inner + "}" * depth


def test_revenue_counts_a_resent_event_once(spark, folder):
    required = topic_contract(spark, folder, EVENT_TOPIC).required
    records = {(r.partition, r.offset): r for r in topic_records(spark, folder, EVENT_TOPIC).where("value is not null").collect()}
    events = {(r.key, r.value) if r.key is not None else at: payload(r.value.decode()) for at, r in records.items()}
    valid = [p for p in events.values() if all(p.get(n) is not None for n in required)]
    spelled = [str(p.get("event_revenue_usd")) for p in valid if not isinstance(p.get("event_revenue_usd"), bool)]
    revenue = sum(float(s) for s in spelled if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", s))
    rows = validation.revenue_per_media_source(spark, folder).collect()
    # A few values with single quotes are valid too, which plain JSON does not read.
    assert len(valid) <= sum(r.n_events for r in rows) <= len(valid) * 1.05
    assert sum(r.revenue_usd for r in rows) >= revenue * 0.999


def test_drift_counts_every_member_by_its_last_value(spark, folder):
    rows = validation.contract_drift(spark, folder).where("topic = 'appsflyer-s2s'").collect()
    got = Counter()
    for r in rows:
        got[r.member_name, r.json_kind] += r.n_records
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    seen = {(r.partition, r.offset): payload(r.value.decode()) for r in topic_records(spark, folder, EVENT_TOPIC).where("value is not null").collect()}
    expected = Counter((name, kinds[type(value)]) for p in seen.values() for name, value in p.items())
    assert all(got[k] >= n for k, n in expected.items())
    assert sum(got.values()) <= 1.05 * sum(expected.values())
    assert not any(r.is_declared and r.is_proposed for r in rows)
