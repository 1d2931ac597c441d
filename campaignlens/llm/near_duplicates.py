"""Documents whose word shingles overlap: an exact Jaccard join.

Two documents link when they share at least 80 % of the union of their
distinct five-word shingles.  Candidates come from PartEnum signatures.
Shingle hashes are cut into P partitions.  Sets of sizes a <= b that link
differ in at most (a + b) / 9 shingles, so they agree on all but that many
partitions, and each set only needs signatures for one partition more than it
may differ in.  Taking the partitions with the most shingles keeps the rule
exact, because the fullest partition that two sets share is then among the
chosen ones of both, and it avoids empty partitions that fit any document.
Any other order of partitions by content does as well, so those that are
common, such as parts of a passage many documents quote, come last.
P depends on a band of sizes; sets near the end of a band also join the next.

Equal sets form one class and only its first document takes part.  In a large
bucket of one signature every member is first compared with one other.  Before
shingles are compared, a sketch of one byte per cell rules out most pairs that
cannot link: sets that differ in d shingles differ in at most d cells.  The
members that this leaves in different components get a second, independent
set of signatures, the rarest first, and those of different components that
share one of these early enough are compared, unless the parities of their
shingles already differ in too many bits.  So copies never expand into all pairs, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.components import connected_components
from campaignlens.llm.texts import read_documents, slices, split_words, stored

SHINGLE = 5
BAND = 3
LARGE_BUCKET = 16
PARITY_WORDS = 16
MOST_COMMON = 500_000
PARITIES = [f"p{k}" for k in range(PARITY_WORDS)]
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (murmur finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text: ``(offsets, hashes)``.

    A-Z are lower-cased; a text of fewer than five words is one shingle, a
    text without words has none.
    """
    offsets, codes, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
    hashes = known[codes] if len(codes) else np.zeros(0, np.uint64)
    n = np.diff(offsets)
    total = hashes * FACTORS[0]
    left = np.repeat(offsets[1:], n) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(1, SHINGLE):
        total[:-k or None] += np.where(left[:len(hashes) - k] > k, hashes[k:] * FACTORS[k], np.uint64(0))
    total = mix(total + np.minimum(left, SHINGLE).astype(np.uint64))
    keep = left >= SHINGLE
    first = offsets[:-1][(n > 0) & (n < SHINGLE)]
    keep[first] = True
    sets = [np.unique(total[a:b][keep[a:b]]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([*sets, np.zeros(0, np.uint64)])


NONE_COMMON = np.zeros((2, 0), np.uint64)


def signatures(offsets: np.ndarray, hashes: np.ndarray, common: np.ndarray = NONE_COMMON,
               every: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of shingle sets, as ``(index of the set, signature, rank)``.

    ``common`` has the signatures to avoid in its first row, ascending, and how
    often they are found in its second; the rarest are taken first.  With
    ``every``, each filled partition gives a signature.  The rank is the place,
    from 0, in the order in which a set takes its signatures of one band.
    """
    sizes = np.diff(offsets)
    found = []
    level, low, high = 0, 1, BAND + 1
    while low * 4 <= sizes.max(initial=0) * 5:
        members = np.flatnonzero((sizes * 5 >= low * 4) & (sizes < high) & (sizes > 0))
        if len(members):
            owner, signature = _level_signatures(level, max(1, high // 3), high - 1, members, offsets, hashes,
                                                 common, every)
            order = np.argsort(owner, kind="stable")
            owner = owner[order]
            found.append((owner, signature[order], np.arange(len(owner)) - np.searchsorted(owner, owner)))
        level, low, high = level + 1, high, high * BAND
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner, signature, rank = map(np.concatenate, zip(*found))
    return owner, signature, rank


def _level_signatures(level: int, partitions: int, largest: int, members: np.ndarray,
                      offsets: np.ndarray, hashes: np.ndarray, common: np.ndarray,
                      every: bool) -> tuple[np.ndarray, np.ndarray]:
    def sign(part: np.ndarray, content: np.ndarray) -> np.ndarray:
        return mix(content + mix(part.astype(np.uint64) + np.uint64((level + 1) << 40)) * FACTORS[1])

    sizes = np.diff(offsets)[members]
    wanted = (sizes + np.minimum(sizes * 5 // 4, largest)) // 9 + 1
    owner = np.repeat(np.arange(len(members)), sizes)
    own = hashes[np.repeat(offsets[members] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(owner))]
    part = ((own >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
    cell = owner * partitions + part
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    count = np.diff(np.append(starts, len(cell)))
    content = np.add.reduceat(mix(own), starts)
    cell = cell[starts]
    owner, part = cell // partitions, cell % partitions
    signature = sign(part, content)
    if every:
        return members[owner], signature
    avoid = np.zeros(len(signature), np.uint64)
    if common.shape[1]:
        at = np.minimum(np.searchsorted(common[0], signature), common.shape[1] - 1)
        avoid = np.where(common[0][at] == signature, common[1][at], avoid)
    order = np.lexsort((-part, -count, avoid, owner))
    owner, part, signature = owner[order], part[order], signature[order]
    filled = np.bincount(owner, minlength=len(members))
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(filled) - filled, filled)
    chosen = rank < wanted[owner]
    owner, part, signature = owner[chosen], part[chosen], signature[chosen]
    more_owner, more_part = [], []
    for i in np.flatnonzero(filled < wanted).tolist():  # these also need empty partitions
        empty = np.setdiff1d(np.arange(partitions), part[owner == i])[::-1][:wanted[i] - filled[i]]
        more_owner += [i] * len(empty)
        more_part += empty.tolist()
    blank = sign(np.array(more_part, np.int64), np.zeros(len(more_part), np.uint64))
    return members[np.append(owner, np.array(more_owner, np.int64))], np.append(signature, blank)


def _batches(source: DataFrame, schema: str, make) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in slices(batches):
                yield make(batch)
    return source.mapInArrow(run, schema)


def sketches(offsets: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """For each set, one byte for every cell of its hashes: the sum of the cell.

    A set has as many cells as the power of two up to its size.  Adding up
    neighbours gives the sketch with half as many.
    """
    sizes = np.diff(offsets)
    bits = np.log2(np.maximum(sizes, 1)).astype(np.int64)
    cells = np.concatenate([[0], np.cumsum(1 << bits)])
    shift = np.repeat(64 - bits, sizes).astype(np.uint64)
    at = np.where(shift < 64, hashes >> np.minimum(shift, np.uint64(63)), np.uint64(0)).astype(np.int64)
    total = np.bincount(at + np.repeat(cells[:-1], sizes), (mix(hashes) & np.uint64(255)).astype(float), cells[-1])
    data = (total.astype(np.int64) & 255).astype(np.uint8).tobytes()
    return [data[a:b] for a, b in zip(cells[:-1].tolist(), cells[1:].tolist())]


def may_link(x: bytes, y: bytes, total: int) -> bool:
    """False if sets with these sketches and ``total`` shingles together cannot link."""
    x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(x) > len(y):
        x = x[::2] + x[1::2]
    while len(y) > len(x):
        y = y[::2] + y[1::2]
    return 9 * int(np.count_nonzero(x != y)) <= total


def hashed_anew(offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same sets under a second, independent hash."""
    anew = mix(hashes ^ FACTORS[2])
    parts = [np.sort(anew[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return offsets, np.concatenate([*parts, np.zeros(0, np.uint64)])


def parities(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each set, whether each of ``64 * PARITY_WORDS`` cells holds an odd number of hashes.

    Sets that differ in d shingles differ in at most d of these bits.
    """
    bits = np.zeros((len(offsets) - 1) * PARITY_WORDS, np.uint64)
    cell = hashes % np.uint64(64 * PARITY_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    np.bitwise_xor.at(bits, owner * PARITY_WORDS + (cell >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (cell & np.uint64(63)))
    return bits.reshape(-1, PARITY_WORDS)


def _common_signatures(texts: DataFrame, anew: bool = False) -> np.ndarray:
    """The signatures most often found in ``texts`` and their counts, at most ``MOST_COMMON``."""
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1))
        _, signature, _ = signatures(*(hashed_anew(*sets) if anew else sets), every=True)
        return pa.record_batch([pa.array(signature.view(np.int64))], names=["signature"])

    found = _batches(texts, "signature bigint", make)
    top = (found.groupBy("signature").count().where("count >= 3")
           .orderBy(F.desc("count"), "signature").limit(MOST_COMMON).toArrow())
    signature, count = (top[c].to_numpy().view(np.uint64) for c in ("signature", "count"))
    order = np.argsort(signature)
    return np.stack([signature[order], count[order]])


def _summaries(texts: DataFrame) -> DataFrame:
    """``id``, ``n``, ``digest``, ``signatures`` and ``sketch`` of every text."""
    common = texts.sparkSession.sparkContext.broadcast(_common_signatures(texts))

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, hashes = shingle_sets(batch.column(1))
        owner, signature, _ = signatures(offsets, hashes, common.value)
        order = np.argsort(owner, kind="stable")
        lists = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))]).astype(np.int32)
        digests = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.record_batch(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(lists), pa.array(signature[order].view(np.int64))),
             pa.array(sketches(offsets, hashes), pa.binary())],
            names=["id", "n", "digest", "signatures", "sketch"])
    return _batches(texts, "id bigint, n bigint, digest binary, signatures array<bigint>, sketch binary", make)


def _sets(texts: DataFrame) -> DataFrame:
    """``id`` and ``hashes``: the shingle set as packed 64-bit integers."""
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, hashes = shingle_sets(batch.column(1))
        return pa.record_batch([batch.column(0), pa.array(
            [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
            names=["id", "hashes"])
    return _batches(texts, "id bigint, hashes binary", make)


def _second_signatures(texts: DataFrame) -> DataFrame:
    """``id`` and ``second``: signatures after hashing the shingles anew.

    ``rank`` is the place of a signature among those of its set and band, and
    ``n`` the size of the set.  Sets that link differ in at most a ninth of their sizes'
    sum, so the first signature they share has no higher rank in either.
    ``p0``, ``p1`` and so on are the parities of the set.
    """
    common = texts.sparkSession.sparkContext.broadcast(_common_signatures(texts, anew=True))

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, hashes = hashed_anew(*shingle_sets(batch.column(1)))
        owner, signature, rank = signatures(offsets, hashes, common.value)
        odd = parities(offsets, hashes).view(np.int64)[owner]
        return pa.record_batch([batch.column(0).take(pa.array(owner)), pa.array(signature.view(np.int64)),
                                pa.array(rank), pa.array(np.diff(offsets)[owner]),
                                *(pa.array(odd[:, k]) for k in range(PARITY_WORDS))],
                               names=["id", "second", "rank", "n", *PARITIES])
    return _batches(texts, "id bigint, second bigint, rank bigint, n bigint, "
                    + ", ".join(f"{p} bigint" for p in PARITIES), make)


def _bucket_pairs(rows: DataFrame) -> DataFrame:
    """Pairs to compare from rows ``signature, id``.

    A small bucket gives all its pairs.  In a large one each member is paired
    with the first, and ``signature`` is set, so that it can be revisited.
    The rows stream through in order; one small bucket is held at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hub = (np.zeros(0, np.int64), np.zeros(0, np.int64)), None

        def out(a, b, bucket) -> pa.RecordBatch:
            return pa.record_batch([pa.array(a), pa.array(b), bucket], names=["a", "b", "signature"])

        def settle(keys: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
            size = np.diff(np.append(starts, len(keys)))
            for n in np.unique(size[(size > 1) & (size <= LARGE_BUCKET)]).tolist():
                grid = ids[starts[size == n][:, None] + np.arange(n)]
                left, right = np.triu_indices(n, 1)
                a = grid[:, left].reshape(-1)
                yield out(a, grid[:, right].reshape(-1), pa.nulls(len(a), pa.int64()))
            for s, n in zip(starts[size > LARGE_BUCKET].tolist(), size[size > LARGE_BUCKET].tolist()):
                yield out(np.full(n, ids[s]), ids[s:s + n], pa.array(keys[s:s + n]))

        for batch in batches:
            keys, ids = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns))
            if hub and len(keys):  # the large bucket of the last batch may go on
                n = int(np.searchsorted(keys, hub[0], "right"))
                yield out(np.full(n, hub[1]), ids[:n], pa.array(keys[:n]))
                keys, ids = keys[n:], ids[n:]
                hub = hub if not len(keys) else None
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if len(keys) - last > LARGE_BUCKET:
                hub, last = (keys[-1], ids[last]), len(keys)
            yield from settle(keys[:last], ids[:last])
            held = keys[last:], ids[last:]
        yield from settle(*held)

    return (rows.select("signature", "id").repartition("signature").sortWithinPartitions("signature", "id")
            .mapInArrow(run, "a bigint, b bigint, signature bigint"))


def _links(pairs: DataFrame, summaries: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that share at least 80 % of their shingles."""
    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [may_link(x, y, n) for x, y, n in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                linked.append(100 * shared >= 80 * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def joined(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        left, right = (rows.select(F.col("id").alias(i), *[F.col(c).alias(c + i) for c in rows.columns if c != "id"])
                       for i in ("a", "b"))
        return pairs.join(left, "a").join(right, "b")

    sizes = joined(pairs, summaries.select("id", "n")).where(
        "5 * least(na, nb) >= 4 * greatest(na, nb)").select("a", "b")
    likely = stored(joined(sizes, summaries.select("id", "n", "sketch"))
                    .select("a", "b", "sketcha", "sketchb", F.expr("na + nb").alias("total"))
                    .mapInArrow(rule_out, "a bigint, b bigint"), "likely-pairs")
    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "likely-documents")
    sets = stored(_sets(texts.join(wanted, "id", "left_semi")), "shingle-sets")
    return stored(joined(likely, sets).select("a", "b", "hashesa", "hashesb")
                  .mapInArrow(compare, "a bigint, b bigint"), "links")


def near_duplicate_components(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns ``key``, ``n_shingles`` and ``component_id``, the least key that
    links lead to, one row per input row.  Keys are 64-bit integers.  Null,
    empty and blank texts link with nothing.  Rows that repeat a key are one
    document with several texts: what links to one of them links to the key.
    """
    texts = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    summaries = stored(_summaries(texts), "shingle-summaries")
    classes = stored(summaries.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "classes")
    copies = stored(summaries.select("id", "digest").join(classes, "digest")
                    .select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b"), "copies")
    firsts = summaries.select("id", "signatures").join(copies.select(F.col("a").alias("id")), "id", "left_anti")
    found = stored(_bucket_pairs(firsts.select(F.explode("signatures").alias("signature"), "id"))
                   .where("a != b"), "bucket-pairs")
    links = _links(found.select("a", "b").distinct(), summaries, texts)
    components = stored(connected_components(links), "components")

    # Large buckets whose members are still in several components.
    members = found.where("signature is not null").select("signature", F.explode(F.array("a", "b")).alias("id")).distinct()
    named = members.join(components.withColumnRenamed("vertex", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = stored(named.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x < y").select("signature"), "open-buckets")
    left = stored(named.join(mixed, "signature", "left_semi")
                  .select("id", "component").distinct(), "open-documents")
    again = stored(_second_signatures(texts.join(left, "id", "left_semi")).join(left, "id"), "second-buckets")
    split = again.groupBy("second").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    again = again.join(split.select("second"), "second", "left_semi")
    other = again.select("second", F.col("id").alias("b"), F.col("component").alias("other"),
                         F.col("rank").alias("other_rank"), F.col("n").alias("other_n"),
                         *[F.col(p).alias(f"other_{p}") for p in PARITIES])
    differ = " + ".join(f"bit_count({p} ^ other_{p})" for p in PARITIES)
    rest = again.join(other, "second").where(
        "component < other and 9 * greatest(rank, other_rank) <= n + other_n "
        f"and 5 * least(n, other_n) >= 4 * greatest(n, other_n) and 9 * ({differ}) <= n + other_n").select(F.col("id").alias("a"), "b").distinct()
    known = components.select(F.col("vertex").alias("a"), F.col("component").alias("b"))
    final = connected_components(known.unionByName(_links(rest, summaries, texts)).unionByName(copies))
    return (summaries.select("id", "n").join(final.withColumnRenamed("vertex", "id"), "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_components(read_documents(spark, folder))
