"""Remove lines that many documents share, with an index that documents can join and leave.

The index is split into shards by line.  Its reference table has a row for each line and document
that holds it, so a line's count is exact at any time.  A cuckoo filter per shard knows which lines the
index holds.  It is asked about every line that comes in, part by part, and takes up those that it doesn't know.
Only lines that it reports are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.llm.cuckoo import CuckooFilter
from ingestgate.llm.text import ASCII_SPACE, text_slices
from ingestgate.session import fresh_work_dir

MAX_HOT_LINES = 10_000
# References that come to a shard in the first load; its filter takes a few bytes for each different line.
SHARD_REFERENCES = 5_000_000
# What a shard gets, in this order.
FILTER, MISSED, LINES = 0, 1, 2


def line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """The lines of a text that have a key, a 128-bit hash of the stripped line in lower case, and their numbers."""
    found: dict[bytes, list[int]] = {}
    if len(text) < min_chars:
        return found
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip(ASCII_SPACE).lower()
        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
            found.setdefault(xxhash.xxh128_digest(key), []).append(number)
    return found


def hashes_of(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8")[::2].astype(np.uint64)


class LineIndex:
    """Lines of the documents added and not removed since, in tables below a shared folder.

    Every change writes new tables and leaves the older ones, so a failed change can be repeated
    under a new object.  Adding a document twice needs removing it twice.  Lines of fewer than ``min_chars``
    characters, white space around them apart, are not indexed.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint", min_chars: int = 20, n_shards: int | None = None):
        self.spark, self.folder, self.id_type, self.min_chars = spark, folder, id_type, min_chars
        self.n_shards, self.generation = n_shards, 0

    def references(self, generation: int | None = None) -> DataFrame:
        """Rows of ``key, doc, version, lines, change``; a change of -1 takes back one of 1."""
        chosen = [generation] if generation else range(1, self.generation + 1)
        return self.spark.read.parquet(*[f"{self.folder}/references-{g}" for g in chosen])

    def _screened(self, generation: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/screened-{generation}")

    def filters(self) -> DataFrame:
        if not self.generation:
            return self.spark.createDataFrame([], "shard bigint, filter binary")
        return self._screened(self.generation).where("filter is not null").select("shard", "filter")

    def _write_references(self, docs: DataFrame, change: int, id_col: str, text_col: str) -> None:
        min_chars = self.min_chars

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in text_slices(batch["text"]):
                    rows, keys, lines = [], [], []
                    for i in range(len(texts)):
                        for key, numbers in line_keys(texts.row(i), min_chars).items():
                            rows.append(texts.first_row + i)
                            keys.append(key)
                            lines.append(numbers)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys, pa.binary()),
                            *(batch[c].take(pa.array(rows, pa.int64())) for c in ("doc", "version")),
                            pa.array(lines, pa.list_(pa.int32())),
                            pa.array([change] * len(keys), pa.int32()),
                        ],
                        ["key", "doc", "version", "lines", "change"],
                    )

        text = F.col(text_col).cast("string")
        chosen = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
        schema = f"key binary, doc {self.id_type}, version bigint, lines array<int>, change int"
        chosen.mapInArrow(find, schema).write.parquet(f"{self.folder}/references-{self.generation + 1}")
        if self.n_shards is None:
            self.n_shards = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.references(1).count() // SHARD_REFERENCES)

    def _missed(self) -> DataFrame:
        """Lines that the filters don't hold, as they took them for others when they came last.

        All references to such a line that came then were reported, and it had none before.
        """
        last = self.generation
        if not last:
            return self.spark.createDataFrame([], "key binary")
        reported = self._screened(last).where("reported").groupBy("key").agg(F.sum("n").alias("n"))
        came = self.references(last).where("change > 0").join(reported, "key", "left_semi").groupBy("key").agg(F.count("*").alias("n"))
        alone = came.join(reported, ["key", "n"], "left_semi").select("key")
        if last == 1:
            return alone
        before = self.spark.read.parquet(*[f"{self.folder}/references-{g}" for g in range(1, last)])
        held = before.join(alone, "key", "left_semi").groupBy("key").agg(F.sum("change").alias("held")).where("held > 0")
        return alone.join(held, "key", "left_anti")

    def _screen(self, lines: DataFrame, removing: bool) -> None:
        """Show the filters rows of ``key, n``, and write the lines that they report together with the filters as they are then.

        A shard's lines pass one by one, so the task that has it holds its filter only.
        """

        def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, cuckoo = None, CuckooFilter()
            for batch in batches:
                shards = batch["shard"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    if b == a:
                        continue
                    if shards[a] != shard:
                        if shard is not None:
                            yield screened(shard, [], [], [], cuckoo)
                        shard, cuckoo = int(shards[a]), CuckooFilter()
                    rows = batch.slice(a, b - a)
                    step = rows["step"].to_numpy()
                    for stored in rows["filter"].filter(pa.array(step == FILTER)):
                        cuckoo = CuckooFilter.from_bytes(stored.as_py())
                    cuckoo.add(hashes_of(rows["key"].filter(pa.array(step == MISSED)).to_pylist()))
                    new = pa.Table.from_batches([rows.filter(pa.array(step == LINES))]).group_by("key").aggregate([("n", "sum")])
                    hashes, n = hashes_of(new["key"].to_pylist()), new["n_sum"].to_numpy()
                    if removing:
                        cuckoo.remove(hashes)
                        continue
                    known = cuckoo.contains(hashes)
                    cuckoo.add(hashes[~known])
                    told = known | (n > 1)
                    if told.any():
                        yield screened(shard, new["key"].filter(pa.array(told)).to_pylist(), n[told], known[told], None)
            if shard is not None:
                yield screened(shard, [], [], [], cuckoo)

        def rows(frame: DataFrame, step: int) -> DataFrame:
            have = {"shard": F.pmod(F.xxhash64("key"), F.lit(self.n_shards)), "key": F.lit(None).cast("binary"), "n": F.lit(0).cast("bigint"), "filter": F.lit(None).cast("binary")}
            return frame.select(*[F.col(c) if c in frame.columns else v.alias(c) for c, v in have.items()], F.lit(step).alias("step"))

        incoming = rows(self.filters(), FILTER).unionByName(rows(self._missed(), MISSED)).unionByName(rows(lines, LINES))
        incoming = incoming.repartition("shard").sortWithinPartitions("shard", "step")
        schema = "shard bigint, key binary, n bigint, reported boolean, filter binary"
        incoming.mapInArrow(screen, schema).write.parquet(f"{self.folder}/screened-{self.generation + 1}")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        self._write_references(docs, 1, id_col, text_col)
        self._screen(self.references(self.generation + 1).mapInArrow(count_keys, "key binary, n bigint"), removing=False)
        self.generation += 1

    def remove(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take back documents as they were added; lines that no document holds any more leave the filters."""
        self._write_references(docs, -1, id_col, text_col)
        left = self.references(self.generation + 1).select("key").distinct()
        every = self.references().unionByName(self.references(self.generation + 1))
        gone = every.join(left, "key", "left_semi").groupBy("key").agg(F.sum("change").alias("n")).where("n <= 0")
        self._screen(gone, removing=True)
        self.generation += 1

    def _holding(self, lines: DataFrame) -> DataFrame:
        """References to the given ``lines``, with their columns.

        A line that very many documents hold, by its count ``n``, is matched where its references already are, so
        they never meet in one task; fewer than ``MAX_HOT_LINES`` lines can be that frequent.
        """
        references = self.references()
        often = references.count() // MAX_HOT_LINES
        hot, others = F.broadcast(lines.where(F.col("n") > often).drop("n")), lines.where(F.col("n") <= often).drop("n")
        rest = references.join(hot.select("key"), "key", "left_anti")
        return references.join(hot, "key").unionByName(rest.join(others, "key"))

    def shared_lines(self, min_docs: int) -> DataFrame:
        """``key, n_docs, keeper`` of lines in at least ``min_docs`` documents; the keeper is the largest id."""
        suspects = self._screened(1)
        for g in range(2, self.generation + 1):
            suspects = suspects.union(self._screened(g))
        keys = suspects.where("key is not null").groupBy("key").agg(F.sum("n").alias("n"))
        held = self._holding(keys).groupBy("key", "doc").agg(F.sum("change").alias("n")).where("n > 0")
        return held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper")).where(F.col("n_docs") >= min_docs)

    def lines_to_drop(self, min_docs: int) -> DataFrame:
        """``doc, version, drop``: the numbers of each document's lines that another document keeps."""
        shared = self.shared_lines(min_docs).withColumnRenamed("n_docs", "n")
        surplus = self._holding(shared).where("change > 0 and doc != keeper")
        return surplus.groupBy("doc", "version").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("drop"))


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line and batch, so that a line in very many documents is not sent once for each."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by("key").aggregate([([], "count_all")])
        yield from counts.select(["key", "count_all"]).rename_columns(["key", "n"]).combine_chunks().to_batches()


def screened(shard: int, keys: list, n: list, reported: list, cuckoo: CuckooFilter | None) -> pa.RecordBatch:
    """Lines that a shard's filter reports, and the filter if there is one."""
    stored = [] if cuckoo is None else [cuckoo.to_bytes()]
    columns = [
        pa.array([shard] * (len(keys) + len(stored)), pa.int64()),
        pa.array([*keys, *[None] * len(stored)], pa.binary()),
        pa.array([*n, *[0] * len(stored)], pa.int64()),
        pa.array([*map(bool, reported), *[False] * len(stored)], pa.bool_()),
        pa.array([*[None] * len(keys), *stored], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "key", "n", "reported", "filter"])


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep a line that ``min_docs`` or more documents hold only in the one with the largest id.

    Lines are compared without white space at their ends and with A-Z in lower case; shorter ones than
    ``min_chars`` characters always stay.  All columns stay, with the text changed, and ``n_lines``
    (before) and ``n_dropped`` are added, or replaced.  A null text stays null and, like an empty one, counts as one
    empty line.  Rows without an id stay whole and do not count; rows with equal ids are one document.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, fresh_work_dir(spark, "line-index"), docs.schema[id_col].dataType.simpleString(), min_chars)
    index.add(docs, id_col, text_col)
    return without_lines(docs, index.lines_to_drop(min_docs), id_col, text_col)


def without_lines(docs: DataFrame, drops: DataFrame, id_col: str, text_col: str) -> DataFrame:
    docs = docs.drop("n_lines", "n_dropped").withColumn(text_col, F.col(text_col).cast("string"))
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    doc, text = names[id_col], names[text_col]
    joined = plain.join(drops, (F.col(doc) == F.col("doc")) & (F.xxhash64(text) == F.col("version")), "left").drop("doc", "version")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch[c] for c in names.values()}
            dropped = pa.compute.fill_null(pa.compute.list_value_length(batch["drop"]), 0).cast(pa.int64())
            n_lines = pa.compute.add(pa.compute.fill_null(pa.compute.count_substring(batch[text], "\n"), 0), 1).cast(pa.int64())
            touched = pa.compute.is_valid(batch["drop"])
            if pa.compute.any(touched).as_py():
                kept = []
                for value, drop in zip(batch[text].filter(touched), batch["drop"].filter(touched), strict=True):
                    gone = set(drop.as_py())
                    kept.append("\n".join(line for i, line in enumerate(value.as_py().split("\n")) if i not in gone))
                columns[text] = pa.compute.replace_with_mask(batch[text], touched, pa.array(kept, batch[text].type))
            yield pa.RecordBatch.from_arrays([*columns.values(), n_lines, dropped], [*columns, "n_lines", "n_dropped"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    return joined.mapInArrow(cut, f"{fields}, n_lines bigint, n_dropped bigint").toDF(*names, "n_lines", "n_dropped")
