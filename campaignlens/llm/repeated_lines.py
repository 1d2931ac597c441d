"""Drop lines that many documents share, such as menus, notices and footers.

A line counts as repeated when its normalised form is long enough and stands in
enough documents.  Only the document with the largest key keeps it.  Lines
travel as hashes; the texts themselves are read again at the end, where each
document leaves out the lines found at the positions listed for it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.texts import read_documents, stored

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; letters with accents stay as they are."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document without the lines it shares with later ones: ``key``, ``n_lines``, ``n_dropped``, ``kept``.

    Lines end at a newline.  They are compared without white space at both ends
    and without regard to A-Z case; keys of fewer than ``min_chars`` characters
    or in fewer than ``min_documents`` documents are left alone.  A null or
    empty text is one empty line.  Rows that repeat a key are one document and
    each comes back; rows without a key come back whole and do not count.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key).alias("key"), body.alias("body"))
    # The text's hash tells rows that repeat a key but differ in text apart.
    version = F.xxhash64("body")
    long_lines = (rows.where("key is not null").select("key", version.alias("version"),
                                                       F.posexplode(F.split("body", "\n")).alias("place", "line"))
                  .withColumn("line", F.trim("line", F.lit(BLANKS))).where(F.length("line") >= min_chars)
                  .withColumn("line", lower_ascii(F.col("line"))))
    # Two hashes with different seeds: one alone would meet itself among 10^12 lines.
    lines = stored(long_lines.select("key", "version", "place", F.xxhash64("line").alias("line"),
                                     F.xxhash64(F.lit(1), "line").alias("line_2")), "long-lines")
    repeated = stored(lines.groupBy("line", "line_2")
                      .agg(F.count_distinct("key").alias("documents"), F.max("key").alias("keeper"))
                      .where(F.col("documents") >= min_documents).drop("documents"), "repeated-lines")
    drops = (lines.join(repeated, ["line", "line_2"]).where("key < keeper")
             .groupBy("key", "version").agg(F.collect_set("place").alias("places")))
    dropped = F.coalesce("places", F.array().cast("array<int>"))
    kept = F.when(F.col("places").isNull(), F.col("body")).otherwise(F.array_join(
        F.filter(F.split("body", "\n"), lambda line, place: ~F.array_contains("places", place)), "\n"))
    return (rows.withColumn("version", version).join(drops, ["key", "version"], "left")
            .select(F.col("key").alias(key), F.size(F.split("body", "\n")).cast("bigint").alias("n_lines"),
                    F.size(dropped).cast("bigint").alias("n_dropped"), kept.alias("kept")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents after the removal of repeated lines, with a digest of what is left."""
    return drop_repeated_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
