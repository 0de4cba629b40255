"""The operators applied to the tables of a data folder; each job takes (spark, data folder) and returns a DataFrame.

Texts, spans and files that an operator returns are reduced to counts and checksums here.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.llm.backoff_lm import score_by_backoff_model
from ingestgate.llm.collocations import collocations
from ingestgate.llm.decontamination import find_benchmark_passages, is_contaminated
from ingestgate.llm.line_dedup import drop_shared_lines
from ingestgate.llm.packing import pack_documents
from ingestgate.llm.quality_rules import apply_quality_rules
from ingestgate.llm.repeated_runs import find_repeated_runs
from ingestgate.llm.rule_ensemble import score_quality
from ingestgate.llm.samples import labelled_texts
from ingestgate.llm.sharding import shuffle_into_shards
from ingestgate.llm.simhash import near_duplicates
from ingestgate.llm.token_files import read_token_files, write_token_files
from ingestgate.llm.toxicity import ToxicityModel, fit_toxicity, tag_toxicity
from ingestgate.llm.wordpiece_length import count_word_pieces, sentencepiece_vocabulary
from ingestgate.session import fresh_work_dir, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder() -> Column:
    """One of five parts that a document belongs to by its id; some parts are held out to measure models on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), window=4096, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in a new shared folder, and describe each document as read back."""
    folder = fresh_work_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark, and of which items."""
    found = find_benchmark_passages(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    items = F.array_sort(F.array_distinct("spans.item"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated(0.05).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others hold them too, and a checksum of the text that stays."""
    cleaned = drop_shared_lines(documents(spark, data_dir), min_docs=3, min_chars=20)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among its near duplicates."""
    return near_duplicates(documents(spark, data_dir), shingle=3, radius=3)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str, per_label: int = 1000) -> ToxicityModel:
    """Learned from at most ``per_label`` toxic and as many other documents outside the held-out part."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(id_remainder() != 0)
    return fit_toxicity(labelled_texts(docs, labels, "toxic", per_label))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is by the toxic words found in it."""
    docs = documents(spark, data_dir)
    tagged = tag_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return tagged.select("doc_id", (id_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass rules on their counts and read like documents labelled as good."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(id_remainder() != 0)
    judged = apply_quality_rules(documents(spark, data_dir), labels)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is by a few weighted rules on its statistics."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(id_remainder() != 0)
    scored, _ = score_quality(documents(spark, data_dir), labels)
    return scored.select("doc_id", (id_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word pieces each document has, to plan token budgets without tokenising."""
    return count_word_pieces(documents(spark, data_dir), *sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def backoff_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is by a backoff model of the corpus, and by word counts alone."""
    scored = score_by_backoff_model(documents(spark, data_dir), training=id_remainder() != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle into 40 shards, whose counts differ by one at most."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + F.lit(16).cast("bigint")).alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shuffle_into_shards(sizes, n_shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, its longest one, and checksums of all and of the text without the repeats."""
    found = find_repeated_runs(docs, min_repeats=4, min_words=6)
    # The greatest length wins, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.expr("-longest.start").alias("start"),
        F.expr("longest.length").alias("length"),
        F.expr("-longest.period").alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together far more often than chance."""
    return collocations(documents(spark, data_dir), max_words=5, min_count=100, top=2000)
