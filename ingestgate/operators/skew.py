"""Attach each row's group-level value without sending a hot group to one task.

A group (a sender, a repeated body) may hold a large share of all rows.  The
per-group value comes from an aggregation with a map-side partial step; it is
then joined back in two parts:

* hot groups, each holding more than ``1 / MAX_HOT_GROUPS`` of the rows, of
  which there are therefore fewer than ``MAX_HOT_GROUPS``: a broadcast join,
  done where the rows already are;
* all other groups: a shuffle join, in which no group exceeds that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_GROUPS = 10_000


def join_group_value(rows: DataFrame, group: list[str], value: Column, name: str, min_rows: int = 1) -> DataFrame:
    """``rows`` of groups with at least ``min_rows`` rows, each with ``value`` aggregated over its group as ``name``."""
    per_group = rows.groupBy(*group).agg(value.alias(name), F.count(F.lit(1)).alias("_n"))
    per_group = per_group.where(F.col("_n") >= min_rows)
    total = per_group.agg(F.sum("_n").alias("t")).first()["t"] or 0
    threshold = max(total // MAX_HOT_GROUPS, 1)
    # sum(_n) = total, so fewer than MAX_HOT_GROUPS groups exceed the threshold.
    hot = per_group.where(F.col("_n") > threshold).select(*group, name)
    cold = per_group.where(F.col("_n") <= threshold).select(*group, name)
    hot_rows = rows.join(F.broadcast(hot), group)
    cold_rows = rows.join(F.broadcast(hot.select(*group)), group, "left_anti").join(cold, group)
    return hot_rows.unionByName(cold_rows)


# Largest small side broadcast by row count; beyond it a shuffle join is used.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows (checked), else unchanged.

    Used for per-partition position tables joined on the topic partition: a
    shuffle join on that key would send a hot partition's records to one task.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def without_copies(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key, where rows with equal keys are copies of each other.

    Few rows have copies, and counting keys finds them from the key columns alone.  Only those rows are
    shuffled whole; all others stay where they are.  A stream keeps the keys that it has seen instead.
    """
    if rows.isStreaming:
        return rows.dropDuplicates(key)
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = broadcast_if_small(counts.where("_n > 1").select(*key))
    copied = rows.join(repeated, key, "left_semi").dropDuplicates(key)
    return rows.join(repeated, key, "left_anti").unionByName(copied).select(*rows.columns)
