"""The whole pipeline, and what each stage does to rows with nulls and repeats."""

import pytest

import corpus_pipeline
from mintscope.llm.corpus import read_corpus


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages(spark, data_dir, scale):
    docs, counts = read_corpus(spark, f"{data_dir}/{scale}"), []
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/{scale}").checkpoint()
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert first.count() > counts[0] > counts[1] > counts[2] == counts[3] > 0.6 * first.count()
    pieces = corpus_pipeline.pack(spark, docs, f"{data_dir}/{scale}")
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 100
