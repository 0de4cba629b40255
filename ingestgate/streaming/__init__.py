"""Structured Streaming jobs: the validation stream, resumption, backfills, monitors and sinks.

Each job reads a stream of envelope rows or webhook requests, keeps its
progress in a checkpoint folder, and writes through replay-safe sinks.  The
``(spark, data_dir)`` functions run a stream over a data folder until all
available input is processed (``availableNow``), then return what it wrote.
"""
