"""From raw documents to training sequences: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, data folder) and returns a DataFrame, which is written and read
again before the next.  All but the last return the columns of the documents, further ones included, whatever they are called; only
``text`` and ``n_chars`` change.  Rows without an id cannot be told apart and are kept by the stages that
compare documents; rows with equal ids are one document.  A null text is an empty one; empty texts are near duplicates of each
other, so one of them stays.  No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.llm.decontamination import find_benchmark_passages, is_contaminated
from ingestgate.llm.line_dedup import drop_shared_lines
from ingestgate.llm.packing import pack_documents
from ingestgate.llm.queries import documents, tokenizer_file, toxicity_model
from ingestgate.llm.simhash import near_duplicates
from ingestgate.llm.toxicity import toxicity_score
from ingestgate.session import fresh_work_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    score = toxicity_score(spark, toxicity_model(spark, docs, data_dir))
    return docs.where(score(F.col("text").cast("string")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that three or more documents hold in one of them only; every document stays."""
    # Under other names no column can clash with those that the operator adds.
    plain = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    names = dict(zip(docs.columns, plain.columns, strict=True))
    kept = drop_shared_lines(plain, min_docs=3, min_chars=20, id_col=names["doc_id"], text_col=names["text"])
    kept = kept.select(plain.columns).toDF(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs, shingle=3, radius=3).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(found.where(is_contaminated(0.05)).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), window=4096, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result is that of the last."""
    docs = documents(spark, data_dir)
    folder = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
