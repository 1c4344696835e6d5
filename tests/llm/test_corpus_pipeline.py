import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_jobs import PASSAGE, documents, folder
from transitkit.llm.toxicity import TRAINING_DOCUMENTS


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").withColumn("_id", F.lit("clash")).withColumn("row", F.lit(1))


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, folder, docs):
    assert TRAINING_DOCUMENTS >= 240
    kept = corpus_pipeline.remove_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    gone = {r[0] for r in documents()} - set(ids(kept))
    toxic = {i for i in range(0, 240, 6)}
    assert gone <= toxic | {503} and len(gone & toxic) >= 0.95 * len(toxic)


def test_one_of_each_group_stays(spark, folder, docs):
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, folder)
    assert kept.schema == docs.schema
    assert {501, 502} & set(ids(kept)) == set() and {1, 500} <= set(ids(kept)) and len(ids(kept)) >= 240


def test_benchmark_text_goes(spark, folder, docs):
    kept = corpus_pipeline.remove_benchmark_text(spark, docs, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == [i for i, text, *_ in documents() if PASSAGE not in (text or "")]


def test_personal_data_is_masked_and_lengths_follow(spark, folder, docs):
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.schema == docs.schema
    rows = {r.doc_id: r for r in masked.collect()}
    for doc_id, text, *_ in documents():
        assert rows[doc_id].n_chars == (None if text is None else len(rows[doc_id].text))
        assert (text is None) == (rows[doc_id].text is None)
        assert "@" not in (rows[doc_id].text or "") and "555" not in (rows[doc_id].text or "")
    assert rows[11].text.endswith("Call [phone] or mail [email].")


def test_whole_pipeline(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "personal_data", "packing"]
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    clean = {i for i, text, *_ in documents()[:240] if i % 6 and PASSAGE not in text}
    assert clean <= kept and not {i for i in kept if i % 7 == 0 and i < 240} and len(kept & set(range(0, 240, 6))) <= 2
