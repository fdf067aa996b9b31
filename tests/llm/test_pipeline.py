from collections import Counter

import pytest

import corpus_pipeline
from regulars.llm.pieces import load_vocabulary
from regulars.llm.tables import COLUMN_TYPES


def test_pipeline_applies_every_stage(spark, medium_dir, sample_docs, sample_quality):
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    processor = load_vocabulary(spark).processor()
    texts = {row.doc_id: processor.decode(row.token_ids) for row in rows}
    originals = {row.doc_id: row.text for row in sample_docs}

    def compute_retention_rate(label: int) -> float:
        doc_ids = [
            doc_id for doc_id, quality in sample_quality.items() if quality == label
        ]
        return sum(doc_id in texts for doc_id in doc_ids) / len(doc_ids)

    assert compute_retention_rate(0) < 0.2 and compute_retention_rate(1) > 0.75
    assert all(
        set(text.split("\n")) <= {*originals[i].split("\n"), ""}
        for i, text in texts.items()
    )
    assert any(text != originals[doc_id] for doc_id, text in texts.items())
    assert len(set(texts.values())) == len(texts)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows(spark, small_dir, odd_docs, name, stage):
    result = stage(spark, odd_docs, small_dir)
    rows = result.collect()
    assert rows
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == list(COLUMN_TYPES["documents"])
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
