"""From raw documents to encoded training text, in four stages.

Every stage is a function of ``(spark, docs, folder)``; what it returns is
written as Parquet and read again as the ``docs`` of the next.  All but the
last return the columns of ``documents``.  Rows that repeat a ``doc_id`` count
as one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.llm import bpe, decontamination, langid, near_duplicates
from campaignlens.llm.texts import read_documents, stored, tokenizer_json

LEAST_CERTAINTY = 0.5


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not among those of ``removed``."""
    gone = stored(removed.select(F.col("doc_id").alias("removed_id")).distinct(), "removed")
    return docs.join(gone, docs["doc_id"] == gone["removed_id"], "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a language that is likelier than not.

    If no document has a label there is no language to tell, and all documents
    with letters stay.
    """
    model = langid.train(docs)
    if not model.languages:
        return without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = langid.identify(docs, model)
    if_known = (F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)
    return without(docs, found.where(~if_known))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_components(docs)
    return without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return without(docs, decontamination.find_items(docs, benchmark))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_json())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("subword encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        target = fresh_output_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
