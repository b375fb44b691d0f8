"""The five stages on a small table: what each drops, masks or repeats."""

from __future__ import annotations

import corpus_pipeline


def test_stages_from_raw_documents_to_the_mix(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, corpus_pipeline.materialize(stage(spark, kept, small_dir))
        if name != "source mix":
            assert kept.columns == docs.columns
            assert 0 < kept.count() <= before.count()
            assert kept.select("doc_id").distinct().count() == kept.count()
    assert kept.columns == [*docs.columns, "copy"]
    assert kept.select("doc_id", "copy").distinct().count() == kept.count()
    assert kept.where("text rlike '[a-z]@[a-z]+[.]com'").count() == 0
    again = corpus_pipeline.run(spark, small_dir)
    assert {tuple(r) for r in again.select("doc_id", "copy").collect()} == {tuple(r) for r in kept.select("doc_id", "copy").collect()}
