"""Readers for topic records (Kafka or envelope files) and the project's tables."""

from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import ENVELOPE_SCHEMA, read_topic, stream_files, stream_topic

__all__ = ["ENVELOPE_SCHEMA", "read_table", "read_topic", "stream_files", "stream_topic"]
