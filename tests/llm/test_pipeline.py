"""The stages in a row on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, odd, no_docs, scratch):
    item = spark.createDataFrame([("i", "the same id with another text")], "item_id string, text string")
    item.write.parquet(f"{scratch}/benchmark.parquet")
    for docs in (odd, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch)
            assert out.count() <= docs.count()
            if name != "token_ids":
                assert out.columns == docs.columns


def test_run_gives_ids_that_decode_to_the_text(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert got.count() > 0 and got.where("not intact or size(ids) != n_tokens").count() == 0
