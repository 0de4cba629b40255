"""Results that involve time do not depend on the session time zone."""

from ingestgate.plans import validation
from ingestgate.streaming import monitors


def snapshot(spark, data_dir):
    lateness = sorted(tuple(r) for r in validation.event_lateness(spark, data_dir).collect())
    per_day = sorted(map(tuple, validation.accepted_events_per_app_day(spark, data_dir).collect()), key=str)
    parsed = sorted(map(tuple, validation.event_time_parse_check(spark, data_dir).collect()), key=str)
    hourly = sorted(tuple(r) for r in monitors.windowed_outcome_counts(spark, data_dir).collect())
    return lateness, per_day, parsed, hourly


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    utc = snapshot(spark, sf001)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = snapshot(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
