"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that the stage before it kept and returns those it
keeps, with the same columns; the last one returns token pieces.  ``run`` writes
each stage's result to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.decontamination import find_leaks
from caseflow.llm.jaccard_join import similar_groups
from caseflow.llm.packing import pack_texts
from caseflow.llm.queries import TOXIC_FROM, documents, fitted_severity, ranks_file
from caseflow.llm.repeated_text import remove_repeats
from caseflow.llm.severity import score_severity
from caseflow.llm.text_arrays import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic by the ordinal severity model of the folder's labels.

    Every row is judged by its own text, also repeated ones; a null or empty text stays.
    """
    return score_severity(docs, fitted_severity(spark, sf_dir)).where(F.col("p_toxic") < TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; a repeated row stays once.

    Texts without words are no copies of each other.  Documents without an id cannot stand for a group: each of their texts stays once.
    """
    first = similar_groups(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))
    return kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes that occurred before; a document of which nothing is left goes.

    Characters of which only some bytes were cut go as a whole.  A null text becomes empty.  Of texts that share an id,
    the one that sorts first counts as the earlier one.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeats(docs, carry=others or ["doc_id"]).where("n_bytes = 0 or octet_length(kept) > 0")
    kept = F.col("kept").cast("string")
    text = F.when(F.size("spans") == 0, kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("�"), F.lit("")))
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, word for word or reworded.

    All rows of an id go with one of them.  Documents without an id or text stay.
    """
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048.

    Every row is packed, also repeated ones and those without an id; a null or empty text is a single end token.
    """
    return pack_texts(docs, ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a landing folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
