"""Every stage of the corpus pipeline, and the whole of it, on documents with nulls, empty texts and repeated rows.

The added texts are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiwatch.llm.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """A folder of tables with odd rows among the documents."""
    source, target = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("corpus"))
    documents = read_table(spark, source, "documents")
    first = documents.where("doc_id = 3")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "src0", 0), (-3, "the house is big and old", None, None, 24)],
                                documents.schema)
    documents.unionByName(odd).unionByName(first).unionByName(first.withColumn("doc_id", F.lit(5000).cast("long"))).write.parquet(
        f"{target}/documents.parquet")
    read_table(spark, source, "labels").write.parquet(f"{target}/labels.parquet")
    return target


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_keeps_clean_documents(spark, folder, name, stage):
    documents = read_table(spark, folder, "documents")
    found = stage(spark, documents, folder)
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    if name == "tokens":
        assert found.count() == documents.count() and found.where("doc_id in (-1, -2) AND n_tokens > 0").isEmpty()
        return
    assert found.columns == documents.columns
    assert len(kept) > 0.5 * documents.count()
    if name == "toxicity":
        assert {-1, -2, -3, 3, 5000} <= kept
    if name == "language":
        assert {-1, -2}.isdisjoint(kept) and {-3, 3, 5000} <= kept
    if name == "near duplicates":
        assert 5000 not in kept and found.where("doc_id = 3").count() == 1 and -3 in kept


def test_the_pipeline_ends_with_tokens(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 100 and found.where("n_tokens * 4 != octet_length(token_ids) OR n_tokens = 0").isEmpty()
    assert found.where("doc_id in (-1, -2, 5000)").isEmpty()
