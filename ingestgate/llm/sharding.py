"""Deal documents to shards in a random order that can be computed instead of stored.

Documents are numbered in the order of their ids, and a keyed permutation shuffles the numbers.  The document
that gets number p goes to slot ``p // shards`` of shard ``p % shards``.  Whoever knows the number of documents
and the seed can tell where a document lies, or which document lies in a slot, without any table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestgate.llm.text import mix
from ingestgate.session import fresh_work_dir

ROUNDS = 6
# Spark's increasing ids hold the partition above the row's place in it.
PLACE_BITS = 33


def permute(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Shuffle the numbers 0 to ``n - 1``; each maps to one of them, and ``backwards`` leads back to it.

    A Feistel network permutes all numbers of an even number of bits.  One that comes out at ``n`` or beyond is
    put in again, until its cycle leads back below ``n``.
    """
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % 2**64], np.uint64)))
    values = np.array(numbers, np.uint64)
    outside = np.arange(len(values))
    while len(outside):
        left, right = values[outside] >> half, values[outside] & mask
        if backwards:
            for key in keys[::-1]:
                left, right = right ^ (mix(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
        values[outside] = left << half | right
        outside = outside[values[outside] >= n]
    return values.astype(np.int64)


def shard_and_slot(row_number: int, n_rows: int, n_shards: int, seed: int = 0) -> tuple[int, int]:
    """Where the document with this number lies."""
    slot, shard = divmod(int(permute(np.array([row_number]), n_rows, seed)[0]), n_shards)
    return shard, slot


def row_in_slot(shard: int, slot: int, n_rows: int, n_shards: int, seed: int = 0) -> int:
    """Number of the document that lies there."""
    place = slot * n_shards + shard
    if not (0 <= shard < n_shards and 0 <= place < n_rows):
        raise IndexError(f"shard {shard} has no slot {slot}")
    return int(permute(np.array([place]), n_rows, seed, backwards=True)[0])


def number_rows(rows: DataFrame, order: str, name: str = "row_number") -> DataFrame:
    """``rows`` with their position in ascending ``order``, from 0, in column ``name``.

    Rows are sorted by ranges and written to the shared folder, so a lost executor can't change the ranges
    once they are counted.  Rows with equal values follow each other in any order, and may lie in several ranges.
    A column that is called ``name`` already is replaced.
    """
    spark, folder = rows.sparkSession, fresh_work_dir(rows.sparkSession, "numbered")
    ranged = rows.withColumn(name, F.monotonically_increasing_id()).repartitionByRange(order, name).sortWithinPartitions(order, name)
    ranged.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    placed, part = spark.read.parquet(folder), F.shiftright(name, PLACE_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # One row for each written partition.
    numbered = placed.join(F.broadcast(starts), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_start") + F.col(name).bitwiseAND((1 << PLACE_BITS) - 1)).drop("_part", "_start")


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``row_number`` (in id order), ``shard`` and ``slot``, all from 0.

    Shards differ by one document at most, and slots have no gaps.  All rows count: those without an id come first, and
    repeated ids are documents of their own.  Without rows the result is empty.  Columns that have one of
    the three names already are replaced.  Only the given columns are moved, so leave out texts where they aren't needed.
    """
    numbered = number_rows(docs, id_col)
    n_rows = numbered.count()

    @F.pandas_udf("bigint")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n_rows, seed))

    placed = numbered.withColumn("slot", shuffled("row_number"))
    return placed.withColumn("shard", (F.col("slot") % n_shards).cast("int")).withColumn("slot", F.floor(F.col("slot") / n_shards))


def write_shards(dealt: DataFrame, folder: str) -> None:
    """Write one subfolder for each shard, whose files hold its documents in slot order; large shards take several tasks."""
    ordered = dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
