"""Labelled texts to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestgate.llm.simhash import fingerprints, linked_members
from ingestgate.llm.text import text_slices


def labelled_ids(labels: DataFrame, per_label: int, id_col: str, label_col: str) -> DataFrame:
    """``id, label`` of at most ``per_label`` rows for each of the labels 0 and 1, chosen evenly by a hash of the id."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    chosen = [rows.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label) for label in (0, 1)]
    return chosen[0].union(chosen[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """``text, label`` of a bounded sample of the documents that have a label."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(labelled_ids(labels, per_label, id_col, label_col)), "id")
    return without_near_copies(chosen.select("text", "label").orderBy("label", F.xxhash64("text")).toArrow())


def without_near_copies(labelled: pa.Table, radius: int = 8) -> pa.Table:
    """One text of each group of near copies, as words of a text that was copied often would seem typical of its label."""
    if not len(labelled):
        return labelled
    text = labelled["text"].combine_chunks()
    values = np.concatenate([fingerprints(texts, 3) for texts in text_slices(text)])
    everything = np.ones(len(values), bool)
    first = linked_members(np.zeros(len(values)), values, everything, everything, radius)
    return labelled.filter(pa.array(first == np.arange(len(values))))
