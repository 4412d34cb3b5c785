"""Each operator over a whole folder of text tables, with the settings used in production.

Every function takes a session and the folder holding ``<table>.parquet`` and returns one
row per document, page, conversation or piece: ids, counts and digests that identify
exactly what the operator found or wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.keys import assign_keys
from shopledger.llm import (chat, decontamination, divergence, line_dedup, manifest, mixing, packing, pii, quality, simhash, suffix_dedup,
                            token_files, warc)
from shopledger.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048: one row per piece."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the bytes of any 200-byte string that starts more than once."""
    cleaned = suffix_dedup.remove_repeated_strings(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids written to seekable compressed files and read back: one row per document."""
    files = token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                          scratch_path(spark, "token-files"), end_id=0)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and from which items."""
    hits = decontamination.find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return hits.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = quality.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *map(count, pii.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation: its turns and the text to learn."""
    built = chat.format_conversations(turns)
    back = built.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(chat.read_learned(F.col("formatted"), F.col("loss")), "").alias("learned"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines of three-line passages seen before."""
    return line_dedup.remove_repeated_lines(read(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_removed", "text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back: one row per page."""
    archives = warc.write_archives(read(spark, folder, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def checked_copies(docs: DataFrame) -> DataFrame:
    """Whether the received text of each document (``received_text``) belongs to the collection's manifest."""
    spark = docs.sparkSession
    written = manifest.write_manifest(docs, scratch_path(spark, "manifest"),
                                      received=manifest.document_digest(text="received_text"))
    siblings = F.array_join(F.flatten(F.transform("path", lambda p: F.array(p["before"], p["after"]))), "")
    return manifest.extract_proofs(spark, written).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.fold(F.col("received"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the sources lie apart, and the terms that are typical of each."""
    return divergence.source_divergence(read(spark, folder, "documents"), scratch_path(spark, "vocabularies"), top=200)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of each document, if sources in order of name weigh 5, 2, 1, 5, 2, 1 and so on."""
    docs = read(spark, folder, "documents")
    by_name = F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))  # missing names last
    named = assign_keys(docs.select("source").distinct().withColumn("name", by_name), "name", 0, "number")
    weights = named.select("source", F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("number") - 1) % 3).alias("weight"))
    mix = mixing.mix_sources(docs, weights, scratch_path(spark, "mix"), max_copies=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
