import tempfile

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_docs.columns, name
    left = {r["doc_id"] for r in docs.collect()}
    # Copies of the first text and its edited copy are gone, the first text stays.
    assert 0 in left and not left & {90, 93, 96}


def test_run(spark, odd_docs):
    root = tempfile.mkdtemp(prefix="corpus-")
    odd_docs.write.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.run(spark, root)
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() > 0
