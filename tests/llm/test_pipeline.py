"""The corpus pipeline over tables with odd rows, and over empty ones."""

import os

import pytest

import corpus_pipeline

needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_every_stage_works_on_what_the_one_before_kept(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage_table(stage(spark, docs, odd_folder), "tested-stage")
        assert docs.columns == columns, name
        rows.append(docs.count())
        if name == "exact dedup":
            assert docs.select("text").distinct().count() == rows[-1]
    assert rows[0] > rows[1] > rows[2] >= rows[3] > rows[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@needs_tokenizer
def test_empty_tables_give_an_empty_result(spark, odd_folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd_folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
