"""Corpus jobs over a landing folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from caseflow.llm.fingerprints import bound, likeness, signature, signature_text, with_next
from caseflow.llm.hilbert_shards import curve_shards
from caseflow.llm.jaccard_join import similar_groups
from caseflow.llm.licenses import scan_licenses
from caseflow.llm.packing import pack, token_pieces
from caseflow.llm.page_archive import archive_pages, archived_pages
from caseflow.llm.repeated_text import remove_repeats
from caseflow.llm.severity import fit_severity, score_severity
from caseflow.llm.text_arrays import stored
from caseflow.llm.token_counts import count_tokens, unigram_vocabulary
from caseflow.llm.vector_codes import books_sha256, code_text, compress, with_label_error
from caseflow.session import checkpoint_dir, scratch_path


def documents(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.parquet(f"{landing}/documents.parquet")


# Notices counted wherever they stand, also inside a longer licence name.
BASE_NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_report(spark: SparkSession, landing: str) -> DataFrame:
    """Licence notices per document: all places of the base notices, and every detected licence label."""
    found = scan_licenses(documents(spark, landing))
    base = F.filter("detections", lambda d: d["rule"].isin(*BASE_NOTICES))
    starts = F.transform("base", lambda d: d["start"])
    labels = F.array_sort(F.array_distinct(F.transform("base", lambda d: d["label"])))
    kept = F.transform(F.filter("detections", lambda d: d["kept"]), lambda d: d["label"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, kept)), ",").alias("labels"), "score",
    )


# A text is rejected as toxic from this chance on.
TOXIC_FROM = 0.5


def fitted_severity(spark: SparkSession, landing: str):
    """The severity model of a landing folder; labelled toxic texts of low quality have the highest grade."""
    labels = spark.read.parquet(f"{landing}/labels.parquet").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).when(F.col("toxic") == 1, 1)
    labelled = documents(spark, landing).select("doc_id", "text").join(labels, "doc_id")
    return fit_severity(labelled.withColumn("grade", grade))


def toxicity_report(spark: SparkSession, landing: str) -> DataFrame:
    """Expected severity, chance of toxicity and the verdict for every document."""
    scored = score_severity(documents(spark, landing).select("doc_id", "text"), fitted_severity(spark, landing))
    return scored.select("doc_id", "severity", "p_toxic", (F.col("p_toxic") >= TOXIC_FROM).alias("toxic"))


def shard_report(spark: SparkSession, landing: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, in Hilbert order of language, source and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    slim = documents(spark, landing).select(
        "doc_id", "lang", "source", size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = curve_shards(slim, ["lang", "source", "size"], ["text_crc32", "doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def ranks_file() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packing_report(spark: SparkSession, landing: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = token_pieces(documents(spark, landing), ranks_file())
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def fingerprint_report(spark: SparkSession, landing: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last third comes from the next document."""
    texts = documents(spark, landing).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("marks", signature(F.col("text")))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut))
    rows = with_next(marked, "doc_id", ["text", "marks"]).select(
        "doc_id", n.cast("long").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"),
        bound(edited, lambda e: F.struct(F.sha2(e.cast("binary"), 256).alias("sha"), signature(e).alias("marks"))).alias("edited"))
    return rows.select(
        "doc_id", "n_chars", F.col("edited.sha").alias("edited_sha256"), signature_text(F.col("marks")).alias("fingerprint"),
        signature_text(F.col("edited.marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited.marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def token_count_report(spark: SparkSession, landing: str) -> DataFrame:
    """Unigram tokens of every document."""
    vocabulary = unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(documents(spark, landing), vocabulary).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "n_tokens")


def repeated_text_report(spark: SparkSession, landing: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred before."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(documents(spark, landing)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_report(spark: SparkSession, landing: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_groups(documents(spark, landing), size=3, percent=90)


def vector_code_report(spark: SparkSession, landing: str) -> DataFrame:
    """Four-byte codes of all embeddings, and the error that they leave per vector and per label."""
    coded, books = compress(spark.read.parquet(f"{landing}/embeddings.parquet"))
    return with_label_error(coded).select(
        "vec_id", code_text().alias("code"), "error", "label_error", F.lit(books_sha256(books)).alias("codebooks_sha256"))


def page_archive_report(spark: SparkSession, landing: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and report what the archives hold."""
    checkpoint_dir(spark)
    path = scratch_path(spark, "pages")
    archive_pages(spark.read.parquet(f"{landing}/pages.parquet"), path)
    return archived_pages(spark, path)
