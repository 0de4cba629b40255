"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.session import fresh_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of edges ``a, b`` but the roots; the root is a component's smallest node.

    In each round every node first hands its larger neighbours, then its smaller ones and itself, to the
    smallest node that it knows, until each component is a star.  The number of rounds grows with
    the logarithm of the graph's size.  Rounds are written to the shared folder, which also cuts the lineage.
    """
    spark, folder = edges.sparkSession, fresh_work_dir(edges.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        rows.write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Edges point from the larger node a to the smaller node b.
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars, state = stored(edges.where("a != b").select(larger, smaller).distinct(), "start")
    for turn in range(1, 200):
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        raised = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        lowered = raised.join(lowest, "a")
        lowered = lowered.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        before = state
        stars, state = stored(lowered.distinct(), str(turn))
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    raise RuntimeError("components did not settle")
