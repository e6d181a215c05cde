"""The whole pipeline over small tables built from the test folder and some odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "when the committee met again in early spring every member brought a carefully written list of open questions about the new bridge"


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    out = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    own = [
        (-1, PASSAGE),
        (-2, "a garden path leads down to the old stone well behind the house where nobody lives now"),
        (-3, "a garden path leads down to the old stone well behind the house where nobody lives now\nand one more line that only this text has"),
        (-4, None),
        (-5, ""),
    ]
    rows = spark.createDataFrame(own, "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("own"), "n_chars": F.length("text").cast("long")}
    )
    table = documents.unionByName(rows.select(*documents.columns)).unionByName(documents.orderBy("doc_id").limit(3))
    table.write.parquet(f"{out}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE.upper())], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_every_stage_takes_effect(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    before = spark.read.parquet(f"{folder}/documents.parquet")
    assert result.columns == [*before.columns, "pieces"]
    texts = {row.doc_id: row.text for row in result.collect()}
    assert len(texts) == result.count()
    assert -1 not in texts
    assert texts[-3] == "a garden path leads down to the old stone well behind the house where nobody lives now\nand one more line that only this text has"
    assert -2 not in texts  # its only line is kept in another document, which leaves an empty text
    assert sum(not text for text in texts.values()) == 1
    lines = [line.strip() for text in texts.values() for line in (text or "").split("\n") if line.strip()]
    assert len(lines) == len(set(lines))


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
