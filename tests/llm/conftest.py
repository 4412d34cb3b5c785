"""Tables for the text operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import odd_documents

# Columns that an operator might use itself.
CLASHING = ("row", "key", "id", "words", "spans", "items", "n_words", "start", "n", "later", "fingerprint")


@pytest.fixture(scope="session")
def documents(spark):
    rows = spark.createDataFrame(odd_documents(), "doc_id bigint, text string")
    return rows.select("*", *[F.lit("extra").alias(c) for c in CLASHING]).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


@pytest.fixture
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
