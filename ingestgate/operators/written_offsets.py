"""Which records of a topic have been written, as one bit for each offset.

A record is known by topic, partition and offset.  The offsets of a partition are kept in bitmaps of 32,768 each, so telling
a record that was landed twice takes a few kilobytes for each stretch of offsets, however long ago the first copy came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.operators.skew import broadcast_if_small

OFFSETS_SCHEMA = "topic string, partition int, bucket bigint, bits binary"
STRETCH = ["topic", "partition", "bucket"]
# Bitmaps take four kilobytes each; more than these are joined by a shuffle.
MAX_BROADCAST_BITMAPS = 5_000


def offset_bitmaps(records: DataFrame) -> DataFrame:
    """``topic, partition, bucket, bits`` for the offsets of all given records."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(bits)


def joined_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One bitmap for each stretch of offsets."""
    return bitmaps.groupBy(*STRETCH).agg(F.bitmap_or_agg("bits").alias("bits"))


def without_written(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose bit is not set; only stretches that the records touch are read and joined."""
    columns = records.columns
    records = records.withColumn("bucket", F.bitmap_bucket_number("offset"))
    low, high = records.agg(F.min("bucket"), F.max("bucket")).first()
    near = joined_bitmaps(bitmaps.where(F.col("bucket").between(F.lit(low), F.lit(high))))
    joined = records.join(broadcast_if_small(near, MAX_BROADCAST_BITMAPS), STRETCH, "left")
    # Bit p of a bitmap is bit p % 8 of its byte p / 8.
    byte = "cast(conv(hex(substring(bits, int(bitmap_bit_position(offset) div 8) + 1, 1)), 16, 10) as int)"
    written = F.expr(f"shiftright({byte}, int(bitmap_bit_position(offset) % 8)) & 1 = 1")
    return joined.where(F.col("bits").isNull() | ~written).select(*columns)
