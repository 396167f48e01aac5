"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import pytest
from conftest import data_dir

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, tmp_path, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir(folder)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    assert counts[0] > counts[1] >= counts[2] == counts[3] < counts[4] == counts[5]
    assert docs.where("lossless").count() == counts[5]
    assert corpus_pipeline.run(spark, data_dir(folder)).count() == counts[5]


def test_training_order_lasts(spark, tmp_path):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    mixed = corpus_pipeline.mixed(spark, docs, "")
    mixed.write.parquet(f"{tmp_path}/mixed")
    encoded = corpus_pipeline.encoded(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    encoded.repartition(5).write.parquet(f"{tmp_path}/encoded")
    stored = spark.read.parquet(f"{tmp_path}/encoded").orderBy("position").collect()
    assert [r["doc_id"] for r in stored] == [r["doc_id"] for r in mixed.collect()]
