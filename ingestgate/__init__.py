"""ingestgate: JSON event ingestion with a data-quality gate, on Spark.

Raw webhook requests are admitted, keyed and encoded as topic records; topic
records are parsed against declared table contracts and split into an event
table and a dead-letter table, in batch or with Structured Streaming.  Every
operator is a plain ``DataFrame -> DataFrame`` function that works the same on
batch and streaming input; jobs in :mod:`ingestgate.plans` and
:mod:`ingestgate.streaming` compose them over a folder of Parquet tables.
"""

__all__ = ["contracts", "session"]
