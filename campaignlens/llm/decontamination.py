"""Find benchmark items inside documents, also after small edits.

Texts are compared as sequences of words, without case and punctuation; in
scripts without spaces, each character is a word.  An item of n words is in a
document if n/4 edits or fewer, wherever they lie, make it part of the text.

Random walks turn edits into plain differences: from some word on, a walk reads
the words at its place and takes or skips a step forward, as the word and the
number of the step decide.  Walks over an item and over its edited copy soon meet
again after an edit, so their readings differ in few steps.  A signature is a
sample of the steps.  Walks start at places all over an item and at every word of
a document; an equal signature leads to a window of the item's size.  Windows
without enough of the item's words are ruled out, and the exact edit distance
decides about the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.texts import read_documents, slices, split_words

WALKS = 3
SAMPLED_STEPS = (0, 2, 4)
STARTS_PER_WALK = 16
# Items below this length are looked up by one or two neighbouring words: a walk needs more room.
WALKED_WORDS = 8
ITEMS_PER_BLOCK = 50_000
WORDS_AT_ONCE = 1 << 20
FILTER_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15)
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
FOUND = "key bigint, item bigint, edits int"


def allowed_edits(n: int) -> int:
    return n // 4


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words without case and punctuation: ``(offsets, hashes)``."""
    offsets, codes, words = split_words(texts)
    if pc.any(pc.match_substring_regex(words, UNSPACED), min_count=0).as_py():
        offsets, codes, words = split_words(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))
    bare = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "").to_pylist()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in bare), np.uint64, len(bare))
    hashes = known[codes] if len(codes) else np.zeros(0, np.uint64)
    kept = np.concatenate([[0], np.cumsum(hashes != 0)]).astype(np.int64)
    return kept[offsets], hashes[hashes != 0]


class Signatures(NamedTuple):
    """One for each word that a walk starts at, with the last word it reads and how many it samples."""
    value: np.ndarray
    last: np.ndarray
    words: np.ndarray


def neighbours(hashes: np.ndarray, count: int) -> Signatures:
    """Signatures of one word or two neighbouring ones."""
    place = np.arange(len(hashes))
    value = (hashes ^ np.uint64(count)) * MIX
    if count == 2:
        value = (value ^ np.append(hashes[1:], hashes[:1])) * MIX
    return Signatures(value ^ (value >> np.uint64(29)), place + count - 1, np.full(len(hashes), count))


def walk(hashes: np.ndarray, number: int) -> Signatures:
    """Signatures of walk ``number`` from every word; the words' bits decide about its steps."""
    place, end = np.arange(len(hashes)), len(hashes) - 1
    value = np.full(len(hashes), number + 3, np.uint64)
    words, read = np.zeros(len(hashes), np.int8), np.full(len(hashes), -1)
    for step in range(SAMPLED_STEPS[-1] + 1):
        word = hashes[np.minimum(place, end)]
        if step in SAMPLED_STEPS:
            value = (value ^ word) * MIX
            value ^= value >> np.uint64(29)
            words += place > read
            read = place
        if step < SAMPLED_STEPS[-1]:
            place = place + ((word >> np.uint64(number * 8 + step)) & np.uint64(1)).astype(np.int64)
    return Signatures(value, place, words)


# How to make each kind of signature, by number.
KINDS = [lambda h: neighbours(h, 1), lambda h: neighbours(h, 2),
         *(lambda h, n=n: walk(h, n) for n in range(WALKS))]


def edit_distance_within(item: list[int], text: list[int]) -> int:
    """Least number of word edits between ``item`` and any part of ``text``.

    Myers' bit-parallel method; the bits of one integer are a table column.
    """
    n, mask, peq = len(item), (1 << len(item)) - 1, {}
    for i, w in enumerate(item):
        peq[w] = peq.get(w, 0) | 1 << i
    plus, minus, score, best, top = mask, 0, n, n, 1 << (n - 1)
    for w in text:
        eq = peq.get(w, 0)
        across = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = (minus | ~(across | plus)) & mask, plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & mask, down << 1 & mask
        eq |= minus
        plus, minus = (down | ~(eq | up)) & mask, up & eq
        best = min(best, score)
    return best


class Items:
    """Benchmark items with the signatures that lead to them."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        with np.errstate(over="ignore"):
            offsets, self.hashes = word_hashes(pa.array(texts, pa.string()))
            size = np.diff(offsets)
            self.ids, self.starts, self.sizes = np.array(ids, np.int64)[size > 0], offsets[:-1][size > 0], size[size > 0]
            self.most = allowed_edits(self.sizes)
            made = [make(self.hashes) if len(self.hashes) else None for make in KINDS]
            rarity = [np.unique(m.value, return_inverse=True, return_counts=True) if m else None for m in made]
            found = [[np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
            for i, (start, n) in enumerate(zip(self.starts.tolist(), self.sizes.tolist())):
                places = {}
                for kind in range(2, len(KINDS)) if n >= WALKED_WORDS else ():
                    m = made[kind]
                    inside = np.flatnonzero((m.last[start:start + n] < start + n)
                                            & (m.words[start:start + n] == len(SAMPLED_STEPS)))
                    if len(inside):
                        times = rarity[kind][2][rarity[kind][1][start + inside]]
                        places[kind] = rarest_of_each_part(inside, times, STARTS_PER_WALK)
                if len(places) < min(WALKS, 2):  # one neighbourhood more than there may be edits is intact
                    count = min(n, 2)
                    places = {count - 1: np.arange(self.most[i] + 1) * count}
                for kind, at in places.items():
                    for column, values in zip(found, (made[kind].value[start + at], np.full(len(at), kind),
                                                      np.full(len(at), i), at)):
                        column.append(values)
            value, kind, item, offset = (np.concatenate(c) for c in found)
            self.kinds = np.unique(kind).tolist()
            order = np.argsort(value, kind="stable")
            self.value, self.item, self.offset = value[order], item[order], offset[order]
            self.seen = np.zeros(1 << FILTER_BITS, bool)
            self.seen[(self.value >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True


def rarest_of_each_part(places: np.ndarray, times: np.ndarray, parts: int) -> np.ndarray:
    """Of each of ``parts`` equal parts of ``places``, the one found the least ``times``."""
    part = np.arange(len(places)) * parts // max(len(places), parts)
    order = np.lexsort((times, part))
    return places[order[np.unique(part[order], return_index=True)[1]]]


def spans(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the spans, and the number of the span that each is in."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


def portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a sequence into slices with sizes of about ``WORDS_AT_ONCE`` together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // WORDS_AT_ONCE)) + 1
    return (slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]))


def has_enough_words(items: Items, item: np.ndarray, hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``hashes[a:b]`` has all but the allowed number of each item's words."""
    place, own = spans(items.starts[item], items.sizes[item])
    near, other = spans(a, b - a)
    shared = np.isin(items.hashes[place] + own.astype(np.uint64) * MIX, hashes[near] + other.astype(np.uint64) * MIX)
    return np.bincount(own, shared, len(item)) >= items.sizes[item] - items.most[item]


def search(items: Items, offsets: np.ndarray, hashes: np.ndarray) -> dict[tuple[int, int], int]:
    """Edits of every item found in the texts, by ``(text, item)`` position."""
    hits, low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for kind in items.kinds if len(hashes) else ():
        value = KINDS[kind](hashes).value
        near = np.flatnonzero(items.seen[(value >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        first, last = (np.searchsorted(items.value, value[near], side) for side in ("left", "right"))
        for column, found in zip((hits, low, high), (near, first, last)):
            column.append(found[last > first])
    hits, low, high = (np.concatenate(c) for c in (hits, low, high))
    best: dict[tuple[int, int], int] = {}
    for some in portions(high - low):
        entry, hit = spans(low[some], (high - low)[some])
        place, item = hits[some][hit], items.item[entry]
        text = np.searchsorted(offsets, place, "right") - 1
        # Neighbouring places are looked at together.
        half = np.maximum(1, items.sizes[item] // 2)
        found = np.unique(np.stack([text, item, (place - items.offset[entry]) // half], 1), axis=0)
        text, item, part = found.T
        half, most = np.maximum(1, items.sizes[item] // 2), items.most[item]
        a = np.maximum(offsets[text], part * half - most)
        b = np.minimum(offsets[text + 1], (part + 1) * half + items.sizes[item] + most)
        for k in portions(items.sizes[item]):
            for w in (np.flatnonzero(has_enough_words(items, item[k], hashes, a[k], b[k])) + k.start).tolist():
                t, i, first = int(text[w]), int(item[w]), items.starts[item[w]]
                edits = edit_distance_within(items.hashes[first:first + items.sizes[i]].tolist(),
                                             hashes[a[w]:b[w]].tolist())
                if edits <= min(int(most[w]), best.get((t, i), edits)):
                    best[t, i] = edits
    return best


def find_items(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every benchmark item that a whole document contains.

    Returns ``key``, ``item_id`` and ``edits``, the words that differ, one
    row per document row and item.  Texts and items without letters or digits
    match nothing; an item of one word is in every text with that word.  Keys
    are 64-bit integers.  The items are searched in blocks of about
    ``ITEMS_PER_BLOCK``, so what a task holds does not grow with the benchmark.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_key).cast("bigint").alias("item"), F.col(item_text).alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    source = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    out = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(Items([r["item"] if r["item"] is not None else -1 for r in rows],
                                                    [r["text"] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            with np.errstate(over="ignore"):
                for batch in slices(batches):
                    found = search(shared.value, *word_hashes(batch.column(1)))
                    texts = [t for t, _ in found]
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array(texts, pa.int64())),
                         pa.array(shared.value.ids[[i for _, i in found]] if found else [], pa.int64()),
                         pa.array(list(found.values()), pa.int32())], names=["key", "item", "edits"])

        part = source.mapInArrow(run, FOUND)
        out = part if out is None else out.unionByName(part)
    return out.select(F.col("key").alias(key), F.col("item").alias("item_id"), "edits")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in the documents."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_items(read_documents(spark, folder), benchmark)
