"""Mine phrases whose words stand together far more often than chance, from truncated suffix trees that are built in parts.

Every word of a text begins a suffix, here cut to the longest phrase asked for.  In a tree of all suffixes the number of
leaves below a phrase is how often it occurs.  The tree is too large for one machine, so it is divided by the suffixes'
first words: a prefix with too many suffixes for a part of the memory budget is extended by a word until each is small
enough, and prefixes are put together to groups that fit the budget.  Each group builds its subtree alone.

Only frequent phrases are asked for, and most suffixes begin with none.  So suffixes are first cut to what may be frequent.  One
pass over the texts counts words and pairs by hash in a table of fixed size, a second one the longer phrases whose pairs are all frequent.
No frequent phrase is missed, whatever shares its place in a table.  A table spares less work once so many words have
been counted that each place is frequent, beyond some ten billion words; results stay the same.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestgate.llm.text import Texts, byte_set, find_words, hash_runs, lower_ascii, mix, text_slices
from ingestgate.operators.skew import broadcast_if_small
from ingestgate.session import fresh_work_dir

BLANKS = byte_set(b" \t")
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Places of a table: one byte each while counting, one bit each once it is complete.
TABLE_BITS = 27
CHUNK_BITS = 18
# Equal suffixes of a task are added up whenever so many have gathered.
GATHERED_ROWS = 1_000_000
# Suffixes that a group may hold: its subtree takes some hundred bytes for each.
GROUP_ROWS = 1_000_000
# Prefixes share buckets by hash; a bucket that is too large is divided into so many by one more word.
BUCKETS, DIVIDED = 4096, 64
BLOCK_TYPE = "prefix_words int, bucket bigint, n_rows bigint, suffixes array<struct<lang: string, suffix: string, n: bigint>>"


def language_keys(languages: pa.Array) -> np.ndarray:
    """Key of the root of each row's tree."""
    coded = languages.dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in coded.dictionary.to_pylist()], np.uint64)
    return mix(seeds[coded.indices.to_numpy()] | np.uint64(1))


@dataclass
class Paths:
    """Words of some texts, and the keys of the phrases of 0, 1, 2 and more words that begin at each.

    Keys belong to a language.  Phrases that would go beyond their piece of text have key 0.
    """

    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def find_paths(texts: Texts, roots: np.ndarray, max_words: int) -> Paths:
    lower = lower_ascii(texts.data)
    words = find_words(Texts(lower, texts.offsets, texts.first_row), BLANKS | BREAKS)
    row = words.row_of_each()
    piece = np.cumsum(BREAKS[lower])[words.starts] + row
    keys = np.zeros((max_words + 1, len(row)), np.uint64)
    keys[0] = roots[row]
    keys[1] = mix(hash_runs(lower, words.starts, BLANKS | BREAKS) ^ keys[0])
    for n in range(1, min(max_words, len(row))):
        keys[n + 1, :-n] = np.where(piece[n:] == piece[:-n], mix(keys[n, :-n] * PAIR_FACTOR + keys[1, n:]), np.uint64(0))
    return Paths(row, words.starts, words.ends, keys)


def is_frequent(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128 > 0) & (keys > 0)


def frequent_places(docs: DataFrame, min_count: int, max_words: int, pairs: Broadcast | None = None) -> np.ndarray:
    """One bit for each place of a table: whether the phrases that share it occur ``min_count`` times together.

    Words and pairs are counted; or, if the places of frequent ``pairs`` are given, longer phrases made of these.
    """
    limit = np.uint8(min(min_count, 255))

    def counted_keys(keys: np.ndarray) -> np.ndarray:
        if pairs is None:
            return keys[1:][keys[1:] > 0]
        frequent = is_frequent(keys[2], pairs.value)
        made, chosen = frequent, []
        for n in range(3, min(max_words, keys.shape[1]) + 1):
            made = made[:-1] & frequent[n - 2 :]
            chosen.append(keys[n, : len(made)][made & (keys[n, : len(made)] > 0)])
        return np.concatenate([keys[0, :0], *chosen])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint8)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                roots = language_keys(batch["lang"].slice(texts.first_row, len(texts)))
                keys = counted_keys(find_paths(texts, roots, max_words if pairs else 2).keys)
                place, n = np.unique(keys >> np.uint64(64 - TABLE_BITS), return_counts=True)
                table[place] = np.minimum(table[place] + np.minimum(n, limit), limit)
        for chunk, counts in enumerate(table.reshape(-1, 1 << CHUNK_BITS)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": [zstandard.ZstdCompressor(level=1).compress(counts.tobytes())]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
                sums[chunk] = np.minimum(sums.get(chunk, np.uint16(0)) + counts.astype(np.uint16), limit).astype(np.uint8)
        for chunk, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": [np.packbits(counts >= limit).tobytes()]})

    schema = "chunk bigint, counts binary"
    complete = docs.mapInArrow(count, schema).repartition("chunk").mapInArrow(add_up, schema)
    bits = np.zeros((1 << (TABLE_BITS - CHUNK_BITS), 1 << (CHUNK_BITS - 3)), np.uint8)
    for row in complete.collect():  # 16 MB in all, however many texts there are
        bits[row["chunk"]] = np.frombuffer(row["counts"], np.uint8)
    return bits.ravel()


def add_equal(suffixes: pa.Table) -> pa.Table:
    """One row for each different key, with the sum of ``n``."""
    _, first, which = np.unique(suffixes["key"].to_numpy(), return_index=True, return_inverse=True)
    n = np.zeros(len(first), np.int64)
    np.add.at(n, which, suffixes["n"].to_numpy())
    return suffixes.take(first).set_column(suffixes.schema.get_field_index("n"), "n", pa.array(n))


def suffix_paths(text: pa.Array, languages: pa.Array, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the keys of its first 0, 1, 2 and more words, 0 beyond its end; and the bytes that these words take."""
    keys, ends = np.zeros((2, max_words + 1, len(text)), np.uint64)
    keys[0] = language_keys(languages)
    for texts in text_slices(text):
        paths = find_paths(texts, keys[0, texts.first_row :], max_words)
        head = np.flatnonzero(np.diff(paths.row, prepend=-1))
        row = paths.row[head]
        for n in range(1, max_words + 1):
            deep = paths.keys[n, head] > 0
            keys[n, texts.first_row + row[deep]] = paths.keys[n, head[deep]]
            ends[n, texts.first_row + row[deep]] = paths.ends[head[deep] + n - 1] - texts.offsets[row[deep]]
    return keys, ends


def in_buckets(suffixes: pa.Table, prefix_words: int, within: int = 0) -> pa.RecordBatch:
    """One row for each bucket of prefixes of so many words, with its suffixes; or of the divided bucket ``within``."""
    suffixes = suffixes.select(["lang", "suffix", "n"]).combine_chunks()
    keys, _ = suffix_paths(suffixes["suffix"].combine_chunks(), suffixes["lang"].combine_chunks(), prefix_words)
    length = (keys > 0).sum(axis=0) - 1  # a shorter suffix is a prefix of its own
    bucket = (keys[length, np.arange(len(length))] % np.uint64(DIVIDED if prefix_words > 1 else BUCKETS)).astype(np.int64) + within * DIVIDED
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    bounds = np.append(starts, len(order))
    rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), suffixes.take(pa.array(order)).to_struct_array().combine_chunks())
    return pa.RecordBatch.from_arrays([pa.array([prefix_words] * len(names), pa.int32()), pa.array(names), pa.array(np.diff(bounds)), rows], ["prefix_words", "bucket", "n_rows", "suffixes"])


def truncated_suffixes(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """The suffixes of all pieces, cut to what may be frequent, in buckets by their first word; equal ones are added up by task.

    Each word counts once.  A rare word's suffix is empty.
    """
    share = docs.sparkSession.sparkContext.broadcast
    pairs = share(frequent_places(docs, min_count, max_words))
    longer = share(frequent_places(docs, min_count, max_words, pairs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n_gathered = [], 0
        for batch in batches:
            for texts in text_slices(batch["text"]):
                languages = batch["lang"].slice(texts.first_row, len(texts))
                paths = find_paths(texts, language_keys(languages), max_words)
                depth, open_end = np.zeros(len(paths.row), np.int64), np.ones(len(paths.row), bool)
                for n, keys in enumerate(paths.keys[1:], 1):
                    open_end &= is_frequent(keys, (pairs if n <= 2 else longer).value)
                    depth += open_end
                key = paths.keys[depth, np.arange(len(depth))]
                _, first, count = np.unique(key, return_index=True, return_counts=True)
                last = first + np.maximum(depth[first], 1) - 1
                data, ends = lower_ascii(texts.data).tobytes(), np.where(depth[first] > 0, paths.ends[last], paths.starts[first])
                suffixes = [b" ".join(data[a:b].split()) for a, b in zip(paths.starts[first].tolist(), ends.tolist(), strict=True)]
                suffix = pa.array(suffixes, pa.binary()).cast(pa.string())
                gathered.append(pa.table({"key": key[first], "lang": languages.take(pa.array(paths.row[first])), "suffix": suffix, "n": count}))
                n_gathered += len(first)
                if n_gathered >= GATHERED_ROWS:
                    gathered = [add_equal(pa.concat_tables(gathered))]
                    n_gathered = 0
        if gathered:
            yield in_buckets(add_equal(pa.concat_tables(gathered)), 1)

    return docs.mapInArrow(cut, BLOCK_TYPE)


def group_prefixes(spark: SparkSession, folder: str, max_words: int) -> DataFrame:
    """The buckets stored as ``level-1``, each with the ``group`` of subtrees that it belongs to.

    A bucket with more suffixes than a group may have is divided by one more word, and written as the next level.  All
    others are put together in their order until a group is full.  Only numbers of buckets pass through one machine: a few for each group.
    """
    levels, taken = [], []
    for words in range(1, max_words + 1):
        level = spark.read.parquet(f"{folder}/level-{words}")
        sizes = [tuple(r) for r in level.groupBy("bucket").agg(F.sum("n_rows")).orderBy("bucket").collect()]
        if words == 1:
            room = min(GROUP_ROWS, 1 + sum(n for _, n in sizes) // int(spark.conf.get("spark.sql.shuffle.partitions")))
        large = [bucket for bucket, n in sizes if n > room and words < max_words]
        levels.append(level)
        taken += [(words, bucket, n) for bucket, n in sizes if n <= room or words == max_words]
        if not large:
            break

        def divide(batches: Iterator[pa.RecordBatch], words: int = words) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket, suffixes in zip(batch["bucket"].to_pylist(), batch["suffixes"], strict=True):
                    yield in_buckets(pa.Table.from_struct_array(suffixes.values), words + 1, bucket)

        chosen = spark.createDataFrame([(b,) for b in large], "bucket bigint")
        level.join(broadcast_if_small(chosen), "bucket", "left_semi").select(*level.columns).mapInArrow(divide, BLOCK_TYPE).write.parquet(f"{folder}/level-{words + 1}")
    filled = np.cumsum([n for *_, n in taken]) // room if taken else []
    groups = [(words, bucket, int(group)) for (words, bucket, _), group in zip(taken, filled, strict=True)]
    groups = spark.createDataFrame(groups, "prefix_words int, bucket bigint, group bigint")
    return functools.reduce(DataFrame.unionByName, levels).join(broadcast_if_small(groups), ["prefix_words", "bucket"])


def subtree_counts(blocks: pa.Table, max_words: int, min_count: int) -> pa.Table:
    """``lang, phrase, n`` for each node of the tree of these suffixes: how many leaves lie below it.

    Nodes above a subtree's own prefix have leaves in other groups too.  They are always returned, others from ``min_count`` on.
    """
    suffixes = pa.Table.from_struct_array(pa.chunked_array([c.flatten() for c in blocks["suffixes"].chunks])).combine_chunks()
    prefix_words = np.repeat(blocks["prefix_words"].to_numpy(), blocks["n_rows"].to_numpy())
    text, languages = suffixes["suffix"].combine_chunks(), suffixes["lang"].combine_chunks()
    keys, ends = suffix_paths(text, languages, max_words)
    # Sorted by their paths, the suffixes below a node follow each other.
    order = np.lexsort(keys[::-1])
    leaves, prefix_words = suffixes["n"].to_numpy()[order], prefix_words[order]
    nodes = []
    for depth in range(max_words + 1):
        path = keys[depth, order]
        starts = np.flatnonzero(np.diff(path, prepend=np.uint64(0)))
        n = np.add.reduceat(leaves, starts) if len(starts) else starts
        wanted = (path[starts] > 0) & ((n >= min_count) | (prefix_words[starts] > depth))
        at = order[starts[wanted]]
        phrases = [p.encode()[:end] for p, end in zip(text.take(pa.array(at)).to_pylist(), ends[depth, at].tolist(), strict=True)]
        nodes.append(pa.table({"lang": languages.take(pa.array(at)), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": n[wanted]}))
    return pa.concat_tables(nodes)


def phrase_counts(docs: DataFrame, max_words: int = 5, min_count: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, n`` for all phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language.

    The empty phrase stands for all words.  A-Z count as a-z.  Phrases don't cross punctuation (``.,;:!?``) or line ends; overlapping occurrences
    count.  A document without a language belongs to ``und``.  Null and empty texts have no words.
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "phrases")
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    docs = docs.select(language.alias("lang"), F.col(text_col).cast("string").alias("text"))
    truncated_suffixes(docs, min_count, max_words).write.parquet(f"{folder}/level-1")
    grouped = group_prefixes(spark, folder, max_words)

    def count(group: pa.Table) -> pa.Table:
        return subtree_counts(group, max_words, min_count)

    nodes = grouped.groupBy("group").applyInArrow(count, "lang string, phrase string, n bigint")
    nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts stand together than apart.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times among ``n`` words.  ``score`` is a thousand times
    ``a * n / (l * r)``, rounded down, for the cut where it is lowest, the earliest of equal ones.  A phrase is left out when it always stands
    within one longer phrase.  Ranks follow score, count and the phrase's bytes.  Texts are read as in ``phrase_counts``.
    """
    counts = phrase_counts(docs, max_words, min_count, lang_col, text_col)
    length = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase != ''").withColumn("words", length)
    candidates = phrases.where("words > 1").withColumnRenamed("n", "a")
    totals = broadcast_if_small(counts.where("phrase = ''").select("lang", "n"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    exact = {name: f"cast({name} as decimal(19, 0))" for name in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("score", F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact)))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")

    # What always stands within a longer phrase always stands within one that is longer by a word.
    without_end = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = candidates.where("words > 2").select("lang", F.explode(without_end).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
