"""Language identification with multinomial naive Bayes over character n-grams.

Letters are lower-cased, everything else counts as a space, and runs of one
to three characters are hashed into a fixed number of buckets.  The model is
a matrix of log-probabilities, languages by buckets; it is broadcast, and
each task scores whole batches of texts in numpy.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.texts import read_documents, slices

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
TRAIN_DOCS_PER_LANGUAGE = 5_000
SMOOTHING = 0.5
UNKNOWN = "und"
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashed n-grams of many texts.

    Returns where each text starts in the joined characters, whether each
    text has a letter, and for every order the bucket of the n-gram at each
    character; n-grams without a letter or across texts get bucket 0, which
    carries no weight.
    """
    lowered = [t.lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.fromiter(map(len, lowered), np.int64, len(lowered))
    starts = np.cumsum(size) - size
    letter = _letters()[points]
    has_letter = np.logical_or.reduceat(letter, starts)
    points = np.where(letter, points, np.uint32(32))
    out, state, some = [], np.zeros(len(points), np.uint32), np.zeros(len(points), bool)
    for n in range(1, max(ORDERS) + 1):
        state = state * np.uint32(0x01000193)
        shifted = len(points) - n + 1
        if shifted > 0:
            state[:shifted] += points[n - 1:]
            some[:shifted] |= letter[n - 1:]
        if n not in ORDERS:
            continue
        mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x9E3779B1)
        bucket = (mixed >> np.uint32(17)).astype(np.int32) % (BUCKETS - 1) + 1
        bucket[~some] = 0
        for back in range(1, n):
            bucket[starts + size - back] = 0
        out.append(bucket)
    return starts, has_letter, out


class LanguageModel:
    """``languages`` and their log-probabilities per order and bucket."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        smooth = counts.astype(np.float64) + SMOOTHING
        smooth[:, :, 0] = 0
        with np.errstate(divide="ignore"):
            table = np.log(smooth / smooth.sum(2, keepdims=True))
        table[:, :, 0] = 0
        self.languages, self.table = languages, table.astype(np.float32)
        self.prior = np.log(documents / documents.sum())

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Most probable language of each text and its posterior probability."""
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        starts, has_letter, grams = ngram_buckets(texts)
        total = np.tile(self.prior, (len(texts), 1))
        for lang in range(len(self.languages)):
            for order, buckets in enumerate(grams):
                total[:, lang] += np.add.reduceat(self.table[lang, order][buckets], starts,
                                                  dtype=np.float64)
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
        return names, np.where(has_letter, score, 0.0)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          docs_per_language: int = TRAIN_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a sample of about ``docs_per_language`` documents per label.

    The sample follows a hash of the key, so it is the same in every run.
    Rows without a text or label are not used.  Without any labelled row the
    model knows no language and predicts ``und``.
    """
    rows = labelled.select(F.xxhash64(key).alias("hash"), F.col(text).alias("text"),
                           F.col(label).alias("label")).where("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, len(ORDERS), BUCKETS)), np.ones(0))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    draw = F.expr("pmod(hash, 1000003) / 1000003")
    sample = rows.where(draw < share[F.col("label")]).select("text", "label")

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches, text=0, max_bytes=SLICE_BYTES):
            texts = pd.DataFrame({"text": batch.column(0).to_pylist(), "label": batch.column(1).to_pylist()})
            for lang, group in texts.groupby("label"):
                _, _, grams = ngram_buckets(group.text.tolist())
                new = np.stack([np.bincount(g, minlength=BUCKETS) for g in grams])
                total[lang] = total[lang] + new if lang in total else new
        for lang, counts in total.items():
            order, bucket = np.nonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(order), pa.string()),
                                   pa.array(order * BUCKETS + bucket, pa.int64()),
                                   pa.array(counts[order, bucket], pa.int64())],
                                  names=["label", "feature", "n"])

    workers = sample.sparkSession.sparkContext.defaultParallelism
    features = (sample.repartition(workers).mapInArrow(count, "label string, feature bigint, n bigint")
                .groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), len(ORDERS) * BUCKETS))
    counts[np.searchsorted(languages, features.label), features.feature] = features.n
    return LanguageModel(languages, counts.reshape(len(languages), len(ORDERS), BUCKETS),
                         np.array([sizes[lang] for lang in languages], float))


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Language of each whole text: ``key``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.  Nothing but
    the text is read, so equal texts have equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            names, scores = shared.value.predict([t or "" for t in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                  names=["key", "lang_pred", "score"])

    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return (source.mapInArrow(score, f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", key))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents, chosen by the checksum of their id, is held out
    of training to measure accuracy.
    """
    documents = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
