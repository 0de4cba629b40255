"""Streaming monitors agree with the same counts computed in batch."""

import functools

from pyspark.sql import functions as F
from ingestgate.streaming import monitors


def test_figures_of_many_batches_keep_their_error(spark):
    rows = spark.range(0, 60_000, 1, 6).select(F.lit("t").alias("topic"), F.lit(1).alias("n"), "id")
    parts = [rows.where(F.col("id") % 7 == k) for k in range(7)]
    figures = [
        p.groupBy("topic").agg(F.count("*").alias("n_events"), F.hll_sketch_agg(F.col("id") % 9000, 14).alias("devices"), F.kll_sketch_agg_double(F.col("id").cast("double"), monitors.LATENESS_SKETCH_SIZE).alias("lateness"))
        for p in parts
    ]
    one = monitors.figures_by(functools.reduce(lambda a, b: a.union(b), figures), "topic").first()
    assert one.n_events == 60_000
    assert abs(one.n_devices - 9000) < 450
    assert all(abs(value - q * 60_000) < 600 for q, value in ((0.5, one.p50), (0.9, one.p90), (0.99, one.p99)))
