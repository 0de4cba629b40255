"""Run one job over a data folder and print its result: ``python -m ingestgate <job> <data_dir> [rows]``."""

from __future__ import annotations

import sys


def all_jobs() -> dict:
    from ingestgate.plans import database, ingest, pipeline_batch, recovery, revenue, schema, stored, topics, validation
    from ingestgate.streaming import monitors, sinks
    from ingestgate.streaming import topics as topic_streams
    from ingestgate.streaming import validation as validation_stream

    jobs = [
        *ingest.JOBS,
        *validation.JOBS,
        *topics.JOBS,
        *schema.JOBS,
        topics.sink_topic,
        pipeline_batch.batch_validate_split,
        pipeline_batch.webhooks_to_tables,
        recovery.dead_letter_replay,
        recovery.dead_letter_requeue,
        recovery.request_to_record_reconciliation,
        validation.validate_store_transactions,
        validation.contract_drift,
        validation.revenue_per_media_source,
        validation.required_field_impact,
        revenue.store_revenue_check,
        topics.topic_retention_gap,
        stored.erase_withdrawn_devices,
        stored.active_devices_rolling,
        database.sink_jdbc_append,
        validation_stream.stream_validate_split,
        validation_stream.stream_backfill_available_now,
        validation_stream.stream_from_latest,
        topic_streams.stream_checkpoint_resume,
        topic_streams.source_topic_stream,
        topic_streams.stream_dedupe_retries,
        monitors.windowed_outcome_counts,
        monitors.ingest_counts_hourly,
        monitors.daily_event_figures,
        monitors.publish_requests_stream,
        sinks.sink_csv,
        sinks.sink_console,
        sinks.sink_jdbc_stream,
    ]
    return {job.__name__: job for job in jobs}


def main(argv: list[str]) -> int:
    jobs = all_jobs()
    if len(argv) < 2 or argv[0] not in jobs:
        print("usage: python -m ingestgate <job> <data_dir> [rows]\njobs: " + ", ".join(sorted(jobs)))
        return 2
    from ingestgate.session import local_session

    spark = local_session()
    rows = int(argv[2]) if len(argv) > 2 else 20
    jobs[argv[0]](spark, argv[1]).show(rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
