from monthwise.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, corpus_dir, texts, tmp_path):
    main(["exact_duplicate_groups", corpus_dir, str(tmp_path / "groups")])
    assert sorted(
        row.doc_id for row in spark.read.parquet(str(tmp_path / "groups")).collect()
    ) == list(texts)
