"""Score documents by a Katz backoff model of n-grams that is learned from the same corpus.

N-grams are known by 64-bit hashes, and everything kept about one of them is in the shard that its hash names, so neither
words nor n-grams have to fit one machine.  Texts become blocks of words once, each a file in the shared folder.  Blocks then ask the shards
twice: for the counts of their different n-grams, and for the weights of the histories where a text has to back off.  A
word pair that stands in every text is one request per block, and a block never moves itself.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.text import SPACE_TABLE, Texts, find_words, hash_runs, lower_ascii, mix, sums_by_row, text_slices
from ingestgate.llm.token_files import file_system
from ingestgate.session import fresh_work_dir

# The lowest bits of an n-gram's key are its length; the start of a text, which is only a history, has length 0.
LENGTH_BITS = np.uint64(7)
START, END_WORD = np.uint64(0), np.uint64(1)
PAIR_FACTOR = np.uint64(0xD6E8FEB86659FD93)
MAX_ORDER = 7
MAX_DISCOUNTED = 5
SHARD_NGRAMS = 8_000_000
# Texts of a block: the larger it is, the fewer n-grams are sent twice, and the more memory a task takes.
BLOCK_BYTES = 6 << 20
# Spark's setting to delete the files of a shuffle as soon as its query has ended.
SHUFFLE_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tasks that the blocks are dealt to.
MAX_TASKS = 10_000


def packed(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, as high bytes vary little."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def text_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, A-Z in lower case, with ``END_WORD`` after each text; and where texts begin and end."""
    lower = lower_ascii(texts.data)
    words = find_words(texts)
    keys = hash_runs(lower, words.starts, SPACE_TABLE) & ~LENGTH_BITS | np.uint64(1)
    return np.insert(keys, words.rows[1:], END_WORD), words.rows + np.arange(len(words.rows))


def before(values: np.ndarray, bounds: np.ndarray, first: int) -> np.ndarray:
    """What each token's predecessor has, and ``first`` for the first token of each text."""
    moved = np.roll(values, 1)
    moved[bounds[:-1]] = first
    return moved


def ngram_keys(tokens: np.ndarray, bounds: np.ndarray, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of the n-grams of 1, 2 ... ``order`` words that end at each token, and which of them there are.

    The start of a text counts as one word before it, and nothing comes before that.
    """
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = [tokens]
    for n in range(2, order + 1):
        keys.append(mix(before(keys[-1], bounds, START) * PAIR_FACTOR + tokens) & ~LENGTH_BITS | np.uint64(n))
    return keys, [place + 2 >= n for n in range(1, order + 1)]


def discounts(types: np.ndarray) -> np.ndarray:
    """What to take off an n-gram count of 0, 1, 2 ... by Good-Turing, from the numbers of n-grams seen once, twice ...

    Counts above ``MAX_DISCOUNTED`` lose as much as that one, so that every history leaves something for unseen words.
    Where the numbers are too few for the formula, all counts lose the same part of one.
    """
    k, n = MAX_DISCOUNTED, types.astype(float)
    r = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        beyond = (k + 1) * n[k] / n[0]
        kept = ((r + 1) * n[1:] / (r * n[:-1]) - beyond) / (1 - beyond)
        if not np.all((kept > 0) & (kept < 1)):
            kept = 1 - np.clip(n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5, 0.1, 0.9) / r
    return np.concatenate(([0.0], r * (1 - kept), [k * (1 - kept[-1])]))


@dataclass
class Totals:
    """Numbers over all training texts; ``types[n - 1]`` says how many n-grams were seen once, twice ... and what follows from it."""

    n_tokens: int
    n_distinct: int
    types: np.ndarray

    def __post_init__(self) -> None:
        self.taken = [discounts(t) for t in self.types]
        self.unseen = max(int(self.types[0][0]), 0.5)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Without a history; all unknown words are one, as probable as the words seen once are together."""
        return np.where(counts > 0, counts, self.unseen) / (self.n_tokens + self.unseen)

    def seen_probability(self, n: int, counts: np.ndarray, history_counts: np.ndarray) -> np.ndarray:
        """Of the last word of n-grams that were seen, after their histories."""
        return (counts - self.taken[n - 1][np.minimum(counts, MAX_DISCOUNTED + 1)]) / np.maximum(history_counts, 1)


def log_backoff_weight(left: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Log10 of what a history leaves for unseen words, over the shorter history's probability of these words."""
    return np.log10(left / (1 - covered))


def by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by shard, and where each shard begins in it.

    Shards are ranges of keys, as the differences between neighbours are shorter then.
    """
    shards = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(shards, kind="stable")
    return order, np.searchsorted(shards[order], np.arange(n_shards + 1))


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def frequent_first(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts.astype(np.int64), kind="stable")


def score_by_backoff_model(docs: DataFrame, training: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text by a model learned from the rows where ``training`` is true.

    A word's probability depends on up to ``order - 1`` words before it, as far as training texts had them together.
    Columns: the id; ``training``; ``n_tokens``, words between ASCII white space and one end; ``n_known``
    of them seen in training; ``train_tokens``; ``base_score``, by word counts alone with a half added to each;
    ``score``, by the backoff model.  A null or empty text is just an end.  Rows with equal ids each have a
    row.  Other columns are ignored.  Without training rows all words are unknown.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "backoff-model")
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], BLOCK_BYTES):
                tokens, bounds = text_tokens(texts)
                words, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
                rank = np.empty(len(words), np.uint32)
                rank[frequent_first(counts)] = np.arange(len(words))  # small numbers for frequent words take less room
                rows = {c: pa.array([batch[c].slice(texts.first_row, len(texts)).to_pylist()], pa.list_(batch[c].type)) for c in ("id", "training")}
                # Only listed blocks count, so one that a lost task has left does no harm.
                block = uuid.uuid4().int >> 65
                files, path = file_system(f"{folder}/texts")
                files.create_dir(path, recursive=True)
                training = np.asarray(rows["training"][0].as_py(), bool)
                with files.open_output_stream(f"{path}/{block}", compression=None) as out:
                    pickle.dump([packed_keys(words), packed(counts.astype(np.uint32)), packed(rank[which]), packed(bounds), packed(training)], out)
                yield pa.RecordBatch.from_arrays([pa.array([block]), *rows.values(), pa.array([len(tokens)])], ["block", "ids", "training", "size"])

    chosen.mapInArrow(encode, f"block bigint, ids array<{id_type}>, training array<boolean>, size bigint").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    n_shards = 1 + order * (blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_NGRAMS

    def block_ngrams(block: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Where texts begin and end, which tokens are for training, and the n-grams that end at each token."""
        files, path = file_system(f"{folder}/texts")
        with files.open_input_file(f"{path}/{block}") as source:
            words, counts, rank, bounds, training = pickle.loads(source.read())
        bounds = unpacked(bounds, np.int64)
        tokens = unpacked_keys(words)[frequent_first(unpacked(counts, np.uint32))][unpacked(rank, np.uint32)]
        return bounds, np.repeat(unpacked(training, np.uint8) > 0, np.diff(bounds)), *ngram_keys(tokens, bounds, order)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different n-grams of each block by shard: twice their count in its training texts, and one more if other texts have them."""
        for block in (block for batch in batches for block in batch["block"].to_pylist()):
            _, trained, ngrams, there = block_ngrams(block)
            keys, which = np.unique(np.concatenate([k[t] for k, t in zip(ngrams, there, strict=True)]), return_inverse=True)
            trained = np.concatenate([trained[t] for t in there])
            counts = 2 * np.bincount(which[trained], minlength=len(keys)) + (np.bincount(which[~trained], minlength=len(keys)) > 0)
            places, cuts = by_shard(keys, n_shards)
            parts = [(s, places[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([s for s, _ in parts], pa.int32()),
                    "block": pa.array([block] * len(parts), pa.int64()),
                    "keys": pa.array([packed_keys(keys[p]) for _, p in parts], pa.binary()),
                    "counts": pa.array([packed(counts[p]) for _, p in parts], pa.binary()),
                }
            )

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        """Sum a shard's counts and send each block those of its n-grams, in the same form; numbers over the shard come along."""
        keys = [unpacked_keys(k) for k in asked["keys"]]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        unique, which = np.unique(np.concatenate(keys), return_inverse=True)
        sent = np.concatenate([unpacked(c, np.int64) for c in asked["counts"]])
        counts = np.bincount(which, sent >> 1, len(unique)).astype(np.int64)
        replies = 2 * counts + (np.bincount(which, sent & 1, len(unique)) > 0)
        length = (unique & LENGTH_BITS).astype(np.int64)
        types = [np.bincount(np.minimum(counts[length == n], MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3)[1:-1] for n in range(1, order + 1)]
        words = counts[length == 1]
        totals = [int(words.sum()), int((words > 0).sum()), *np.concatenate(types).tolist()]
        rows = [(block, shard, packed(replies[w]), None) for block, shard, w in zip(asked["block"], asked["shard"], np.split(which, ends), strict=True)]
        return pd.DataFrame([*rows, (None, asked["shard"].iloc[0], None, totals)], columns=["block", "shard", "counts", "totals"], dtype=object)

    requests = blocks.select("block").repartition(min(max(1, blocks.count()), MAX_TASKS)).mapInArrow(ask, "shard int, block bigint, keys binary, counts binary")
    answered = requests.groupBy("shard").applyInPandas(answer, "block bigint, shard int, counts binary, totals array<bigint>")
    # The requests take most of the disk, and the next shuffle needs the room.
    clean_up_before = spark.conf.get(SHUFFLE_CLEAN_UP)
    spark.conf.set(SHUFFLE_CLEAN_UP, "true")
    try:
        answered.write.parquet(f"{folder}/counts")
    finally:
        spark.conf.set(SHUFFLE_CLEAN_UP, clean_up_before)
    stored = spark.read.parquet(f"{folder}/counts")
    sums = dict(tuple(r) for r in stored.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect())
    n_tokens, n_distinct, *types = (sums.get(i, 0) for i in range(2 + order * (MAX_DISCOUNTED + 1)))
    totals = Totals(n_tokens, n_distinct, np.array(types).reshape(order, -1))

    def judge(answers: pd.DataFrame) -> pd.DataFrame:
        """Score a block's texts but for backoff weights; send shards its part of these weights, and the histories whose weights it needs.

        What an n-gram adds to its history is dealt evenly to all its occurrences in training texts.
        """
        block = int(answers["block"].iloc[0])
        bounds, trained, ngrams, there = block_ngrams(block)
        keys, which = np.unique(np.concatenate([k[t] for k, t in zip(ngrams, there, strict=True)]), return_inverse=True)
        found = np.zeros(len(keys), np.int64)
        found[by_shard(keys, n_shards)[0]] = np.concatenate([unpacked(c, np.int64) for c in answers.sort_values("shard")["counts"]])
        replies = []
        for t, part in zip(there, np.split(found[which], np.cumsum([t.sum() for t in there])[:-1]), strict=True):
            replies.append(np.zeros(len(t), np.int64))
            replies[-1][t] = part
        del keys, which, found
        own, text = replies[0] >> 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        probability = totals.word_probability(own)
        given, needed = [], []
        for n in range(2, order + 1):
            history = before(ngrams[n - 2], bounds, START)
            reply = before(replies[n - 2], bounds, replies[0][bounds[1] - 1])  # there are as many starts as ends
            counts, history_counts = replies[n - 1] >> 1, reply >> 1
            gives = np.flatnonzero(there[n - 1] & trained & (reply & 1 > 0))
            c = counts[gives]
            left = totals.taken[n - 1][np.minimum(c, MAX_DISCOUNTED + 1)] / history_counts[gives]
            given.append((history[gives], left / c, probability[gives] / c))
            needs = np.flatnonzero(there[n - 1] & (counts == 0) & (history_counts > 0))
            needed.append((history[needs], text[needs]))
            probability = np.where(counts > 0, totals.seen_probability(n, counts, history_counts), probability)
        base = np.log10((own + 0.5) / (totals.n_tokens + 0.5 * (totals.n_distinct + 1)))
        values = [np.diff(bounds), sums_by_row(own > 0, bounds), sums_by_row(base, bounds), sums_by_row(np.log10(probability), bounds)]
        del ngrams, replies, trained, there
        rows = [(block, block % n_shards, None, None, None, None, None, *values)]
        if given:
            history, left, covered = map(np.concatenate, zip(*given, strict=True))
            del given
            history, at = np.unique(history, return_inverse=True)
            left, covered = np.bincount(at, left, len(history)), np.bincount(at, covered, len(history))
            needs, text = map(np.concatenate, zip(*needed, strict=True))
            in_order = np.argsort(needs, kind="stable")
            needs, text = needs[in_order], text[in_order]
            (places, cuts), (need_places, need_cuts) = by_shard(history, n_shards), by_shard(needs, n_shards)
            for shard in np.flatnonzero((np.diff(cuts) > 0) | (np.diff(need_cuts) > 0)):
                p, q = places[cuts[shard] : cuts[shard + 1]], need_places[need_cuts[shard] : need_cuts[shard + 1]]
                blobs = packed_keys(history[p]), packed(left[p]), packed(covered[p]), packed_keys(needs[q]), packed(text[q])
                rows.append((block, shard, *blobs, None, None, None, None))
        return pd.DataFrame(rows, columns=judged_columns, dtype=object)

    judged_type = "block bigint, shard int, history binary, left binary, covered binary, needs binary, text binary"
    value_type = "n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>"
    value_columns = ["n_tokens", "n_known", "base_score", "score"]
    judged_columns = ["block", "shard", "history", "left", "covered", "needs", "text", *value_columns]
    answers = stored.where("block is not null").select("block", "shard", "counts")
    judged = answers.groupBy("block").applyInPandas(judge, f"{judged_type}, {value_type}")

    def weigh(sent: pd.DataFrame) -> pd.DataFrame:
        """Finish the backoff weights of a shard's histories, and sum for each text those that it needs; scores only pass through."""
        scores, sent = sent[sent["history"].isna()], sent[sent["history"].notna()]
        rows = [(block, None, None, *values) for block, *values in scores[["block", *value_columns]].itertuples(index=False)]
        if len(sent):
            history, at = np.unique(np.concatenate([unpacked_keys(k) for k in sent["history"]]), return_inverse=True)
            left, covered = (np.bincount(at, np.concatenate([unpacked(v, np.float64) for v in sent[c]]), len(history)) for c in ("left", "covered"))
            weights = log_backoff_weight(left, covered)
            for block, needs, text in zip(sent["block"], sent["needs"], sent["text"], strict=True):
                texts, which = np.unique(unpacked(text, np.int64), return_inverse=True)
                if len(texts):
                    sums = np.bincount(which, weights[np.searchsorted(history, unpacked_keys(needs))])
                    rows.append((block, packed(texts), packed(sums), None, None, None, None))
        return pd.DataFrame(rows, columns=["block", "text", "weight", *value_columns], dtype=object)

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        scored = parts[parts["text"].isna()]
        score = np.array(scored["score"].iloc[0])
        for text, weight in parts.loc[parts["text"].notna(), ["text", "weight"]].itertuples(index=False):
            score[unpacked(text, np.int64)] += unpacked(weight, np.float64)
        return scored[["block", *value_columns]].assign(score=[score])

    weighed = judged.groupBy("shard").applyInPandas(weigh, f"block bigint, text binary, weight binary, {value_type}")
    scored = weighed.groupBy("block").applyInPandas(finish, f"block bigint, {value_type}")
    rows = blocks.select("block", "ids", "training").join(scored, "block").select(F.inline(F.arrays_zip("ids", "training", *value_columns)))
    return rows.select(F.col("ids").alias(id_col), "training", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
