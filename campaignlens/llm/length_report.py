"""Exact token counts of a corpus for every context limit.

Documents are reduced to a histogram of encoded lengths; running sums over
that histogram then give, for each length L, how many documents and tokens
fit a context of L tokens and how many tokens remain when longer documents
are cut at L.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.library_tokens import text_encoder
from campaignlens.llm.texts import read_documents, slices, stored, tokenizer_json

BLOCK = 1024


def length_histogram(documents: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Documents per encoded length: ``n_tokens``, ``n_docs``.

    Null, empty and blank texts have length 0.  Every row counts, repeated
    ones too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        encoder, _ = text_encoder(shared.value)
        for batch in slices(batches, text=0):
            sizes, docs = np.unique(encoder(batch.column(0))[0], return_counts=True)
            yield pa.record_batch([pa.array(sizes, pa.int64()), pa.array(docs, pa.int64())],
                                  names=["n_tokens", "n_docs"])

    parts = (documents.select(F.col(text).cast("string").alias("text"))
             .mapInArrow(count, "n_tokens bigint, n_docs bigint"))
    return parts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Running totals over a length histogram, one row per length.

    ``docs_within`` and ``tokens_within`` count what is at most that long,
    ``docs_longer`` the documents beyond it, ``truncated_tokens`` all tokens
    that remain when every document is cut at that length, and ``quantile``
    the share of documents at most that long.  The sums run within blocks of
    lengths and over the blocks' totals, so no task reads all lengths.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    rows = histogram.withColumn("block", F.expr(f"n_tokens div {BLOCK}"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(everything).alias("all_docs"))
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(blocks, "block").select(
        "n_tokens", "n_docs", "all_docs",
        (F.col("docs_before") + F.sum("n_docs").over(upto)).alias("docs_within"),
        (F.col("tokens_before") + F.sum(tokens).over(upto)).alias("tokens_within"))
    longer = F.col("all_docs") - F.col("docs_within")
    return summed.select(
        "n_tokens", "n_docs", "docs_within", "tokens_within", longer.alias("docs_longer"),
        (F.col("tokens_within") + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (F.col("docs_within") / F.col("all_docs")).alias("quantile"))


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    lengths = stored(length_histogram(read_documents(spark, folder), tokenizer_json()), "text-lengths")
    return context_limits(lengths)
