"""Topic sources: the Kafka envelope, read bounded or as a stream.

Two backends share one schema.  ``format="kafka"`` reads a broker through the
Spark Kafka connector (the ``spark-sql-kafka-0-10`` package must be on the
classpath); ``format="parquet"`` reads envelope files, one row per record, as
landed by a topic archiver or by :func:`ingestgate.sinks.topics.write_topics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestgate.operators.skew import broadcast_if_small

# Spark's Kafka source row, headers included.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
        ),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]


def stream_files(spark: SparkSession, path: str, schema: T.StructType | str, options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Parquet table that is a folder or one file, on any file system that Spark reads.

    A file stream needs a folder, so one file is read as its folder with a filter for its name.  A path that
    does not exist yet is taken as a folder.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if files.exists(location) and files.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded read of one topic (or all when ``topic`` is None), earliest to latest, with headers.

    For Kafka, ``source`` is the bootstrap server list; for files it is an
    envelope folder or file, and the topic filter is pushed into the scan.
    """
    if format == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("includeHeaders", "true")
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    df = spark.read.schema(ENVELOPE_SCHEMA).options(**(options or {})).parquet(source)
    return df.where(F.col("topic") == topic) if topic else df


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    *,
    format: str = "parquet",
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded read of one topic with headers.

    Kafka streams start at ``starting_offsets`` ("latest" by default, or
    "earliest", or a JSON offset map); ``maxOffsetsPerTrigger`` and
    ``minPartitions`` can be passed in ``options``.  A file stream picks up
    every file of the folder that arrives after the query starts, and on its
    first run the files already there; ``maxFilesPerTrigger`` limits batches.
    """
    if format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("includeHeaders", "true")
            .option("startingOffsets", starting_offsets)
        )
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    df = stream_files(spark, source, ENVELOPE_SCHEMA, options)
    return df.where(F.col("topic") == topic) if topic else df



def resume_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; a partition without one is read from its start.

    ``positions`` (``partition, next_offset``) has one row per partition, so
    it is broadcast (after a row-count check) and a hot partition's records
    are never shuffled to one task.
    """
    pos = broadcast_if_small(positions.select("partition", F.col("next_offset").alias("_start_at")))
    joined = records.join(pos, "partition", "left")
    return joined.where(F.col("_start_at").isNull() | (F.col("offset") >= F.col("_start_at"))).drop("_start_at")
