"""Publishing to topic folders: every record once, bytes unchanged, equal keys in one partition."""

from pyspark.sql import functions as F
from ingestgate.plans import topics


def test_sink_topic_round_trip(spark, odd_dir):
    out = topics.sink_topic(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    key = ["topic", "key", "value"]
    def rows(df):
        return sorted((tuple(b"" if v is None else v for v in r), tuple(v is None for v in r)) for r in df.select(key).collect())

    assert rows(out) == rows(src)
    per_key = out.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
