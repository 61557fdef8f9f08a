import shutil

import corpus_pipeline


def test_stages_keep_columns_and_encode_clean_texts(spark, documents, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = documents
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs.write.parquet(f"{tmp_path}/{k}")
        before = spark.read.parquet(f"{tmp_path}/{k}")
        docs = stage(spark, before, folder)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == documents.columns, name
        assert docs.count() > 0, name
    assert docs.columns == ["doc_id", "text", "token_ids"]


def test_run_over_a_folder(spark, data_dir, tmp_path):
    for table in ("documents", "labels"):
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("size(token_ids) > 0").count() > 0


def test_empty_documents(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{data_dir}/sf0.001/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_odd_rows_pass_every_stage(spark, odd_docs, data_dir, tmp_path):
    def texts(docs):
        return {(r["text"] or "").lower() for r in docs.select("text").collect()}

    folder, docs, stages = f"{data_dir}/sf0.001", odd_docs, dict(corpus_pipeline.STAGES)
    assert texts(stages["quality classifier"](spark, docs, folder)) <= texts(docs)
    for name in ("exact deduplication", "near-duplicate join"):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns and texts(kept) == texts(docs), name
        kept.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    mixed = stages["source mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns and texts(mixed) <= texts(docs)
    encoded = stages["byte-level BPE"](spark, docs, folder).collect()
    assert len(encoded) == docs.count() and all((r["text"] == "") == (not r["token_ids"]) for r in encoded)
