"""Every stage of the corpus pipeline on odd rows and on an empty table."""

import corpus_pipeline
from tests.llm.test_operators import ROWS, SCHEMA


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    rows = [(*r[:4], None if r[1] is None else len(r[1]), r[6]) for r in ROWS]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    for docs, any_left in ((documents, True), (documents.limit(0), False)):
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = str(tmp_path / f"{any_left}-{number}")
            stage(spark, docs, "").write.parquet(path)
            docs = spark.read.parquet(path)
            assert name == "best-fit packing" or docs.columns == documents.columns
        assert (docs.count() > 0) == any_left


def test_pipeline_packs_the_documents_of_a_folder(spark, tiny_dir):
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.where("offset + length > 2048").count() == 0 and packed.count() > 0


def test_no_text_leaves_the_removal_of_near_duplicates_twice(spark):
    """Copies with the same id, with none and with ids of their own."""
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(7, text), (7, text), (None, text), (None, text), (8, text), (None, "another text"), (9, "and a third one")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    stage = dict(corpus_pipeline.STAGES)["SimHash near-dedup"]
    assert sorted(map(tuple, stage(spark, documents, "").collect()), key=str) == [
        (7, text), (9, "and a third one"), (None, "another text")]
