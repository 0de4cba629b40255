"""Group near-duplicate documents by the Hamming distance of 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.components import connected_components
from ingestgate.llm.text import Texts, text_slices
from ingestgate.session import fresh_work_dir

SEED = 42
CHUNK = 4096
TASK_ROWS = 50_000


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 of each run of ``shingle`` words, A-Z in lower case; of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    line = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0] + [e + 1 for e in ends[:-shingle]]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :], strict=True)]


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """One fingerprint per text; a bit is set if more than half of the shingles' hashes have it."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        found = shingle_hashes(texts.row(i), shingle)
        hashes += found
        counts[i] = len(found)
    result = np.zeros(len(texts), np.uint64)
    filled = counts > 0
    if filled.any():
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        majority = 2 * ones > counts[filled, None]
        result[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of blocks of 64 values: bit ``k`` of ``planes[b, i]`` is bit ``b`` of value ``k`` of block ``i``."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little").transpose(2, 0, 1)).view("<u8")[:, :, 0]


def close_lanes(planes: np.ndarray, blocks: np.ndarray, queries: np.ndarray, lanes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with all 64 values of its block at once.

    Returns the comparisons that have values within ``radius``, and which of the ``lanes`` those are.
    Counters of differing bits are kept as bit slices, one bit of 64 counters in a word; two
    planes and the lowest slice are added by a full adder and the carry ripples upward.
    Comparisons leave as soon as all their values are beyond the radius.
    """
    alive = np.arange(len(blocks))
    slices = [np.zeros(len(blocks), np.uint64) for _ in range(radius.bit_length())]
    over = ~lanes
    for bit in range(0, 64, 2):
        first, second = (planes[b][blocks[alive]] ^ (np.uint64(0) - (queries[alive] >> np.uint64(b) & np.uint64(1))) for b in (bit, bit + 1))
        either = first ^ second
        carry = (first & second) | (slices[0] & either)
        slices[0] = slices[0] ^ either
        for k in range(1, len(slices)):
            slices[k], carry = slices[k] ^ carry, slices[k] & carry
        over = over | carry
        if bit % 8 == 6:
            keep = over != np.uint64(0xFFFFFFFFFFFFFFFF)
            if not keep.all():
                alive, over, slices = alive[keep], over[keep], [s[keep] for s in slices]
            if not len(alive):
                break
    # Counts now are below the next power of two; those above the radius still have to go.
    above, same = np.zeros(len(alive), np.uint64), ~np.zeros(len(alive), np.uint64)
    for k in reversed(range(len(slices))):
        if radius >> k & 1:
            same &= slices[k]
        else:
            above |= same & slices[k]
            same &= ~slices[k]
    close = ~(over | above)
    return alive[close != 0], close[close != 0]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the smallest label of their component; ``labels[i]`` is the number of a member."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels[:] = shorter


def linked_members(group: np.ndarray, values: np.ndarray, asks: np.ndarray, answers: np.ndarray, radius: int) -> np.ndarray:
    """For each member the first member that it is linked to within its group, directly or through others.

    Members are sorted by group.  Those that ask are compared with those that answer.
    """
    labels = np.arange(len(values))
    targets, queries = np.flatnonzero(answers), np.flatnonzero(asks)
    names, first, sizes = np.unique(group[targets], return_index=True, return_counts=True)
    n_blocks = -(-sizes // 64)
    first_block = np.cumsum(n_blocks) - n_blocks
    place = np.repeat(first_block * 64 - first, sizes) + np.arange(len(targets))
    member = np.full(int(n_blocks.sum()) * 64, -1)
    member[place] = targets
    planes = bit_planes(np.where(member >= 0, values[member], 0))
    lanes = np.packbits((member >= 0).reshape(-1, 64), axis=1, bitorder="little").view("<u8")[:, 0]
    of = np.searchsorted(names, group[queries])
    known = (of < len(names)) & (names[np.minimum(of, len(names) - 1)] == group[queries])
    queries, of = queries[known], of[known]
    width = n_blocks[of]
    bounds = np.concatenate(([0], np.cumsum(width)))
    start, step = 0, 256  # small steps first, as they already join most of a dense group
    while start < len(queries):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + step, "right")) - 1)
        w = width[start:end]
        query = np.repeat(queries[start:end], w)
        block = np.repeat(first_block[of[start:end]] - bounds[start:end] + bounds[start], w) + np.arange(len(query))
        alive, close = close_lanes(planes, block, values[query], lanes[block], radius)
        hit, lane = np.nonzero(np.unpackbits(close.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        join_labels(labels, query[alive[hit]], member[block[alive[hit]] * 64 + lane])
        start, step = end, min(2 * step, 1 << 15)
    return labels


def band_keys(fingerprint: Column, radius: int) -> Column:
    """Keys of which two fingerprints within the radius share at least one.

    The bits are cut into ``radius + 2`` bands; two of them at least are equal, and each pair of bands makes a key.
    """
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    bands = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    return F.array(*(F.xxhash64(F.lit(k), bands[i], bands[j]) for k, (i, j) in enumerate(combinations(range(n), 2))))


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``radius`` of each other, fewer than all such pairs.

    Large groups of one key are cut into chunks of about ``CHUNK``; every two chunks meet in a cell of their own.
    """
    spark = distinct.sparkSession
    keyed = distinct.select(F.explode(band_keys(F.col("fingerprint"), radius)).alias("key"), "fingerprint")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK)
    placed = keyed.join(sizes, "key").select("key", "fingerprint", chunks.alias("chunks"), F.pmod(F.xxhash64("fingerprint", F.lit(1)), chunks).alias("own"))
    cells = placed.select("key", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    cells = cells.select(F.xxhash64("key", low, high).alias("cell"), "fingerprint", (F.col("own") == low).alias("asks"), (F.col("own") == high).alias("answers"))
    folder = fresh_work_dir(spark, "simhash-cells")
    cells.write.parquet(folder)
    cells = spark.read.parquet(folder)
    tasks = F.lit(max(1, -(-cells.count() // TASK_ROWS)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "fingerprint"], ignore_index=True)
        values = rows["fingerprint"].to_numpy()
        labels = linked_members(rows["cell"].to_numpy(), values.view(np.uint64), rows["asks"].to_numpy(), rows["answers"].to_numpy(), radius)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": values[linked], "b": values[labels[linked]]}).drop_duplicates()

    return cells.groupBy(F.pmod("cell", tasks).alias("task")).applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, or through other documents.
    All texts without words, null ones included, have fingerprint zero.  Rows with equal ids each
    have a row; a component without any id has a null id.  Other columns are ignored.
    Equal fingerprints are one from the start, so copies are never compared with each other.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                values = pa.array(fingerprints(texts, shingle).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first_row, len(texts)), values], ["id", "fingerprint"])

    folder = fresh_work_dir(spark, "simhash")
    chosen.mapInArrow(fingerprint, f"id {id_type}, fingerprint bigint").write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return marked.join(components, "fingerprint").select(F.col("id").alias(id_col), text, "component_id")
