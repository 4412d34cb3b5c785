"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote and applies one operator of
``shopledger.llm``: junk goes, passages seen before go, one document of each
near-duplicate group stays, documents that hold benchmark text go, and the rest is
packed.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.decontamination import drop_contaminated
from shopledger.llm.line_dedup import remove_repeated_lines
from shopledger.llm.packing import pack_documents
from shopledger.llm.quality import judge_quality
from shopledger.llm.queries import read, tokenizer_file
from shopledger.llm.simhash import drop_near_duplicates
from shopledger.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, read(spark, sf_dir, "labels")).where("kept").select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that occurred before; ``n_chars`` follows the text."""
    left = remove_repeated_lines(docs).select(F.col("row"), F.col("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
