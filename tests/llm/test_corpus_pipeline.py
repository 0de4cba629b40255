import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ingestgate.session import fresh_work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark):
    """Documents made up for the test: clean ones, toxic ones, copies, shared lines and a benchmark passage."""
    rng = np.random.default_rng(4)

    def prose(n):
        return " ".join(f"w{k}x" for k in rng.integers(0, 4000, n))

    passage, notice = prose(30), "This very line stands in many documents"
    texts = {i: prose(150) for i in range(300)}
    labels = [(i, 0) for i in range(300)]
    for i in range(300, 450):
        texts[i] = f"{prose(60)} blorgful {prose(20)} zanky quimpest {prose(20)}"
        labels.append((i, 1))
    for i in range(10, 20):
        texts[i] = f"{texts[i]}\n{notice}"
    texts |= {501: texts[30].upper(), 502: f"{prose(200)} {passage}", 503: None, 504: ""}
    folder = fresh_work_dir(spark, "corpus-test")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.columns == docs.columns, name
        folder = fresh_work_dir(spark, "stage")
        result.write.parquet(folder)
        docs = spark.read.parquet(folder)
        kept.append({r.doc_id: r for r in docs.collect()})
    toxic, lines, copies, clean = kept
    assert set(toxic) == set(range(300)) | set(range(501, 505))
    assert set(lines) == set(toxic)
    assert [i for i in range(10, 20) if "very line" in lines[i].text] == [19]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines.values())
    assert set(lines) - set(copies) == {501, 504}
    assert set(copies) - set(clean) == {502}


def test_whole_run_packs_every_document_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.select("doc_id").distinct().count() == 301
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def staged(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.columns == docs.columns
        result.write.parquet(folder := fresh_work_dir(spark, "stage"))
        docs = spark.read.parquet(folder)
    return docs


def test_further_columns_stay_as_they_were(spark, data_dir):
    """Columns named like those that the operators add."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id < 40")
    clashing = ["n_lines", "n_dropped", "component_id", "fingerprint", "n_words", "n_hit", "spans", "score", "id", "column_1", "drop", "version"]
    docs = docs.select("*", *[(F.col("doc_id") * 10 + i).alias(c) for i, c in enumerate(clashing)])
    rows = staged(spark, docs, data_dir).collect()
    assert len(rows) == 40
    assert all(r[c] == r.doc_id * 10 + i for r in rows for i, c in enumerate(clashing))


def test_missing_and_repeated_ids(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id < 4").collect()
    rows = [(i if n % 2 else None, r.text, "en", "s", 0) for n, r in enumerate(known) for i in (n, n)]
    kept = staged(spark, spark.createDataFrame(rows, COLUMNS), data_dir).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [1, 1, 3, 3, None, None, None, None]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, COLUMNS), data_dir)
    assert packed.count() == 8


def test_no_documents(spark, data_dir, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
