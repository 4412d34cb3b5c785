"""The stages hand documents on and end with packed sequences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopledger.llm.queries import read


def test_every_stage_keeps_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = documents = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.columns == documents.columns, name
        assert 0 < left.count() <= docs.count()
        docs = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("rows", ["true", "false"])
def test_whole_run_over_odd_or_no_documents(spark, tmp_path, rows):
    """Extra columns carry names that the stages could use themselves."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for table in ("labels", "benchmark"):
        read(spark, folder, table).write.parquet(f"{tmp_path}/{table}.parquet")
    docs = read(spark, folder, "documents").where(rows)
    docs.select("*", *[F.lit(1).alias(c) for c in ("left", "row", "kept")]).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert (pieces.count() > 0) == (rows == "true")
    assert pieces.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
