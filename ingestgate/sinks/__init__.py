"""Sinks: topics (Kafka or envelope folders), console, CSV and JDBC tables."""
