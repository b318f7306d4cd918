"""Web pages as WARC archives in which equal payloads are stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import stored
from caseflow.llm.warc import read_archive, write_archive

# Smaller payloads are stored each time: a reference would save nothing.
SHARED_FROM = 100
PREFIX = "<urn:page:"


def page_number(name: str) -> Column:
    """The page number in a record name."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page below the new folder ``path``.

    Of pages with equal payloads of at least ``SHARED_FROM`` bytes, the one with the smallest ``key`` is a
    response, and the others are revisits that refer to it.  A null page is empty.  A repeated row with the
    smallest key is a response each time.  Pages without a key get a record name of their own.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    slim = pages.select(F.col(key).cast("bigint").alias("k"), F.col(url).alias("target_uri"), payload.alias("payload"))
    rows = slim.withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).withColumn("digest", F.sha2("payload", 256))
    # only payloads that occur again; once stored, their size decides how they are joined
    shared = rows.where(F.col("payload_bytes") >= SHARED_FROM).groupBy("digest").agg(F.min("k").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("n > 1 and first is not null").drop("n"), "shared-payloads")
    again = F.col("first").isNotNull() & ~F.col("k").eqNullSafe(F.col("first"))

    def name(c: str) -> Column:
        return F.concat(F.lit(PREFIX), F.col(c).cast("string"), F.lit(">"))

    write_archive(rows.join(shared, "digest", "left").select(
        name("k").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes", F.when(~again, F.col("payload")).alias("payload")), path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives hold per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Responses are measured by their stored payload; of revisits only headers are read.
    """
    full = read_archive(spark, path, "record_id string, record_type string, payload binary").where("record_type = 'response'")
    slim = read_archive(spark, path, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint")
    responses = full.select(
        page_number("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("bigint").alias("refers_to"))
    return responses.unionByName(slim.where("record_type = 'revisit'").select(
        page_number("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page_number("refers_to").alias("refers_to")))
