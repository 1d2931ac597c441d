"""Score texts with a log-bilinear neural language model.

Tokens are the words of a text, A-Z in lower case, and an end mark.  Frequent
words are classes of their own; all others share classes by their last
letters.  The model predicts the class of the next token from the two before
it: their vectors, each transformed for its distance, add up to a prediction
whose products with the vectors of all classes are the scores.  It learns from
every token of every training document by noise-contrastive estimation: in
each pass all tasks start from the same weights, train on their own texts, and
the mean of what they reach, weighted by tokens, starts the next pass.  When
texts are scored, one matrix product normalises the scores of all contexts.
Within a class, words follow their smoothed counts.

Counts cover every word of every training document.  The most frequent words
travel to the tasks; the others meet their counts in a join.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.llm.texts import read_documents, slices, split_words, stored

FREQUENT = 767
ENDINGS = 256
CLASSES = 1 + FREQUENT + ENDINGS
END = 0
VECTOR = 32
NOISE = 128
BATCH = 1024
EPOCHS = 3
TASK_TOKENS = 2_000_000
COMMON_WORDS = 200_000
COMMON_BYTES = 64
SMOOTHING = 0.1
WEIGHTS = ("bias", "context", "target", "near", "far")


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    return split_words(pc.ascii_lower(pc.fill_null(texts, "")))


def ending_class(word: str) -> int:
    return 1 + FREQUENT + zlib.crc32(word[-3:].encode()) % ENDINGS


def ending_class_column(word: Column) -> Column:
    return (F.crc32(F.right(word, F.lit(3))) % ENDINGS + 1 + FREQUENT).cast("int")


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in the texts: ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0):
            _, codes, words = lower_words(batch.column(0))
            yield pa.record_batch([words, pa.array(np.bincount(codes, minlength=len(words)), pa.int64())],
                                  names=["word", "n"])

    return (documents.select(F.col(text).cast("string").alias("text"))
            .mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


PAIRS = np.arange(CLASSES * VECTOR).reshape(2 * CLASSES, VECTOR // 2)


def add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the vector of ``total`` that ``at`` names; several may name the same."""
    # Seen as complex numbers, floats are added two at a time.
    np.add.at(total.reshape(-1).view(np.complex64), PAIRS[at].ravel(), rows.reshape(-1).view(np.complex64))


class LogBilinear:
    """Vectors of contexts and targets, a transform for each distance, and biases."""

    def __init__(self, frequency: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        share = (frequency + 1) / (frequency + 1).sum()
        self.bias = np.log(share).astype(np.float32)
        self.context = draw.normal(0, 0.3, (CLASSES, VECTOR)).astype(np.float32)
        self.target = draw.normal(0, 0.05, (CLASSES, VECTOR)).astype(np.float32)
        self.near, self.far = (np.eye(VECTOR, dtype=np.float32) * w for w in (1.0, 0.5))
        self.noise_share = share / share.sum()
        self.squares = np.full(sum(getattr(self, n).size for n in WEIGHTS), 1e-2, np.float32)
        self.tables: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def state(self) -> np.ndarray:
        """All that training changes, as one array: the weights, then the sums of their squared steps."""
        return np.concatenate([*(getattr(self, n).ravel() for n in WEIGHTS), self.squares])

    def restore(self, state: np.ndarray) -> None:
        """Take over what :meth:`state` returned."""
        weights, self.squares = np.split(state.astype(np.float32), 2)
        for n, x in zip(WEIGHTS, self.parts(weights)):
            getattr(self, n)[...] = x

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Views of one array of all weights, in the order and shapes of ``WEIGHTS``."""
        ends = np.cumsum([getattr(self, n).size for n in WEIGHTS])
        return [x.reshape(getattr(self, n).shape) for n, x in zip(WEIGHTS, np.split(weights, ends[:-1]))]

    @np.errstate(over="ignore")  # the logistic function of very low scores is 0
    def train(self, classes: np.ndarray, texts: np.ndarray, seed: int = 1) -> None:
        """One pass of noise-contrastive estimation with Adagrad; ``texts`` is where each text begins."""
        first, second = contexts(classes, texts)
        log_noise = np.log(NOISE * self.noise_share).astype(np.float32)
        below = np.cumsum(self.noise_share)
        below /= below[-1]
        state = self.state()
        weights, squares = np.split(state, 2)
        bias, context, target, near, far = self.parts(weights)
        step = np.empty_like(weights)
        to_bias, to_context, to_target, to_near, to_far = self.parts(step)
        place = np.zeros(CLASSES, np.int64)
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(classes))
        tokens = np.stack([first, second, classes], 1).astype(np.int16)[order]
        for k in range(0, len(order), BATCH):
            a, b, w = tokens[k:k + BATCH].T.astype(np.int64)
            # Each class before a token is transformed once; ``a`` and ``b`` then name its rows for either distance.
            seen = np.flatnonzero(np.bincount(a, minlength=CLASSES) + np.bincount(b, minlength=CLASSES))
            place[seen] = np.arange(0, 2 * len(seen), 2)
            a, b = place[a] + 1, place[b]
            before, both = context[seen], np.concatenate([near, far], 1)
            moved = (before @ both).reshape(-1, VECTOR)
            guess = moved[b]
            guess += moved[a]
            # A class drawn several times is compared once, and counts as often as it was drawn.
            drawn = np.bincount(below.searchsorted(draw.random(NOISE), side="right"), minlength=CLASSES)
            noise = np.flatnonzero(drawn)
            offset, aim, other = bias - log_noise, target[w], target[noise]
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, aim) + offset[w]))
            # The logistic function of the noise's scores, negated, in place.
            down = guess @ -other.T
            down -= offset[noise]
            np.exp(down, out=down)
            down += 1
            np.divide(-drawn[noise].astype(np.float32), down, out=down)
            aim *= up[:, None]
            pull = down @ other
            pull += aim
            step[:] = 0
            to_target[noise] = down.T @ guess
            to_bias[:] = np.bincount(w, up, CLASSES)
            to_bias[noise] += np.ones(len(w), np.float32) @ down
            guess *= up[:, None]
            add_rows(to_target, w, guess)
            pulled = np.zeros_like(moved)
            add_rows(pulled, b, pull)
            add_rows(pulled, a, pull)
            pulled = pulled.reshape(-1, 2 * VECTOR)
            to_context[seen] = pulled @ both.T
            to_near[:], to_far[:] = np.split(before.T @ pulled, 2, 1)
            step /= len(w)
            squares += step * step
            step /= np.sqrt(squares)
            step *= 0.05
            weights += step
        self.restore(state)

    def log_probabilities(self, classes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's class given the two tokens before it."""
        if self.tables is None:
            near, far = ((self.context @ x).astype(np.float64) @ self.target.T for x in (self.near, self.far))
            near += self.bias
            top_near, top_far = near.max(1), far.max(1)
            # A score adds up from both distances, so the sums over all classes are one matrix product.
            sums = np.exp(far - top_far[:, None]) @ np.exp(near - top_near[:, None]).T
            self.tables = near, far, np.log(sums) + top_far[:, None] + top_near
        near, far, normaliser = self.tables
        first, second = contexts(classes, texts)
        return near[second, classes] + far[first, classes] - normaliser[first, second]


def contexts(classes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two classes before each token; before a text stand end marks."""
    second, first = np.roll(classes, 1), np.roll(classes, 2)
    second[texts], first[texts] = END, END
    first[np.minimum(texts + 1, len(classes) - 1)] = END
    return first, second


def token_classes(offsets: np.ndarray, codes: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens, each text followed by its end mark, and where texts begin."""
    starts = offsets + np.arange(len(offsets))
    classes = np.full(len(codes) + len(offsets) - 1, END, np.int64)
    inside = np.ones(len(classes), bool)
    inside[starts[1:] - 1] = False
    classes[inside] = of_word[codes] if len(codes) else 0
    return classes, starts[:-1]


@dataclass
class Scorer:
    """What a task needs to score texts."""

    model: LogBilinear
    frequent: pa.Array
    common: pa.Array
    counts: np.ndarray
    tokens: int
    words: int
    ends: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def classes(self, words: pa.Array) -> np.ndarray:
        at = pc.fill_null(pc.index_in(words, value_set=self.frequent), -1).to_numpy().astype(np.int64) + 1
        rare = np.flatnonzero(at == 0)
        endings = pc.utf8_slice_codeunits(words.take(pa.array(rare)), -3).dictionary_encode()
        of_ending = np.array([ending_class(e) for e in endings.dictionary.to_pylist()], np.int64)
        at[rare] = of_ending[endings.indices.to_numpy()]
        return at


def train_network(documents: DataFrame, scorer: Scorer, text: str = "text") -> None:
    """Train the network of ``scorer`` on all tokens of ``documents``.

    Tasks get about ``TASK_TOKENS`` tokens each, so their number grows with the
    corpus.  Their weights are added up in groups; the driver sees one row per
    group, about as many as the square root of the number of tasks.
    """
    context = documents.sparkSession.sparkContext
    known = context.broadcast(scorer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, text=0):
            offsets, codes, words = lower_words(batch.column(0))
            classes, texts = token_classes(offsets, codes, known.value.classes(words))
            yield pa.record_batch([pa.array([block]), pa.array([classes.astype(np.int16).tobytes()]),
                                   pa.array([texts.tobytes()])], names=["block", "classes", "texts"])
            block += 1

    tasks = max(1, scorer.tokens // TASK_TOKENS)
    blocks = stored(documents.select(F.col(text).cast("string").alias("text"))
                    .mapInArrow(encode, "block bigint, classes binary, texts binary")
                    .repartition(tasks).sortWithinPartitions("block"), "token-classes")
    for _ in range(EPOCHS):
        start = context.broadcast(scorer.model)

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, tokens, first = copy.deepcopy(start.value), 0, None
            for batch in batches:
                for block, classes, texts in zip(*(c.to_pylist() for c in batch.columns)):
                    classes = np.frombuffer(classes, np.int16).astype(np.int64)
                    model.train(classes, np.frombuffer(texts, np.int64), seed=block)
                    tokens, first = tokens + len(classes), block if first is None else first
            if tokens:
                yield pa.record_batch([pa.array([first]), pa.array([tokens]), pa.array(
                    [(model.state().astype(np.float64) * tokens).tobytes()])], names=["block", "tokens", "total"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens, total = 0, 0.0
            for batch in batches:
                for n, state in zip(batch["tokens"].to_pylist(), batch["total"].to_pylist()):
                    tokens, total = tokens + n, total + np.frombuffer(state, np.float64)
            if tokens:
                yield pa.record_batch([pa.array([tokens]), pa.array([total.tobytes()])], names=["tokens", "total"])

        sums = (blocks.coalesce(tasks).mapInArrow(train, "block bigint, tokens bigint, total binary")
                .repartition(int(tasks ** 0.5)).sortWithinPartitions("block")
                .mapInArrow(add, "tokens bigint, total binary").collect())
        if sums:
            scorer.model.restore(sum(np.frombuffer(r["total"], np.float64) for r in sums)
                                 / sum(r["tokens"] for r in sums))


def fit(documents: DataFrame, counts: DataFrame, text: str = "text") -> Scorer:
    """Train on all of ``documents``; ``counts`` are their :func:`word_counts`."""
    texts = documents.count()
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Very long words are left to the join, which bounds the size of what is sent.
    top = (counts.where(F.octet_length("word") <= COMMON_BYTES).orderBy(F.desc("n"), "word")
           .limit(COMMON_WORDS).toArrow().combine_chunks())
    common = top["word"].combine_chunks().cast(pa.string()) if len(top) else pa.array([], pa.string())
    n = top["n"].to_numpy() if len(top) else np.zeros(0, np.int64)
    frequent = common[:FREQUENT]
    others = counts.join(F.broadcast(documents.sparkSession.createDataFrame(
        [(w,) for w in frequent.to_pylist()], "word string")), "word", "left_anti")
    class_tokens, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in others.groupBy(ending_class_column(F.col("word")).alias("c")).agg(
            F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_tokens[r["c"]], class_words[r["c"]] = r["n"], r["words"]
    frequency = class_tokens.astype(float)
    frequency[END], frequency[1:1 + len(frequent)] = texts, n[:FREQUENT]
    scorer = Scorer(LogBilinear(frequency), frequent, common, n, tokens + texts, words + 1, texts,
                    class_tokens, class_words)

    train_network(documents, scorer, text)
    return scorer


def score(documents: DataFrame, scorer: Scorer, counts: DataFrame, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Log10 probability of each whole text, one row per input row.

    Returns ``key``, ``n_tokens`` (with the end mark), ``n_known`` (tokens
    seen in training), ``base_score`` (smoothed word frequencies alone) and
    ``score`` (the model).  Null and blank texts are an end mark alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)
    columns = ["row", "key", "word", "times", "n_tokens", "n_known", "base", "model"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s, row = shared.value, TaskContext.get().partitionId() << 36
        base_total = np.log10(s.tokens + SMOOTHING * (s.words + 1))
        inside = np.log10(np.maximum(s.class_tokens + SMOOTHING * (s.class_words + 1), SMOOTHING))
        end = np.log10(s.ends + SMOOTHING) - base_total
        for batch in slices(batches):
            offsets, codes, words = lower_words(batch.column(1))
            n, of_word = np.diff(offsets), s.classes(words)
            classes, starts = token_classes(offsets, codes, of_word)
            model = np.add.reduceat(s.model.log_probabilities(classes, starts), starts) / np.log(10)
            at = pc.fill_null(pc.index_in(words, value_set=s.common), -1).to_numpy().astype(np.int64)
            known = at >= 0
            weight = np.where(known, np.log10(np.append(s.counts, 0)[at] + SMOOTHING), 0)
            spread = np.where(of_word > FREQUENT, weight - inside[of_word], 0)
            sums = [np.concatenate([[0], np.cumsum(x[codes])]) if len(codes) else np.zeros(1)
                    for x in (known.astype(np.int64), weight, spread)]
            has, weighed, spread = (x[offsets[1:]] - x[offsets[:-1]] for x in sums)
            rows = row + np.arange(len(batch))
            row += len(batch)
            keys = pa.array([f"\0{r}" for r in rows.tolist()])  # no word; spreads these rows in the join
            nothing = pa.array(np.zeros(len(batch), np.int64))
            yield pa.record_batch(
                [pa.array(rows), batch.column(0), keys, nothing, pa.array(n + 1), pa.array(has.astype(np.int64) + 1),
                 pa.array(weighed - n * base_total + end), pa.array(model + spread)], names=columns)
            text_of = np.repeat(np.arange(len(batch)), n)
            rare = ~known[codes] if len(codes) else np.zeros(0, bool)
            pair, times = np.unique(text_of[rare] * len(words) + codes[rare], return_counts=True)
            text_of, word = pair // max(1, len(words)), pair % max(1, len(words))
            zero, none = pa.array(np.zeros(len(pair), np.int64)), pa.array(np.zeros(len(pair)))
            yield pa.record_batch(
                [pa.array(rows[text_of]), batch.column(0).take(pa.array(text_of)), words.take(pa.array(word)),
                 pa.array(times.astype(np.int64)), zero, zero, none, none], names=columns)

    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    parts = source.mapInArrow(run, f"row bigint, key {kind}, word string, times bigint, n_tokens bigint, "
                                   "n_known bigint, base double, model double")
    weight = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))
    return (parts.join(counts, "word", "left").groupBy("row", "key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + weight).alias("base_score"),
        F.sum(F.col("model") + weight).alias("score")).drop("row").withColumnRenamed("key", key))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in ten is held out of training."""
    documents = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    training = documents.where(~held_out)
    stored = fresh_output_dir(spark, "word-counts")
    word_counts(training).write.parquet(stored)
    counts = spark.read.parquet(stored)
    scorer = fit(training, counts)
    return score(documents, scorer, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(scorer.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
