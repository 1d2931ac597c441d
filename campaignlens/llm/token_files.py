"""Token-id files with constant-time access by document key.

A dataset folder holds shards in ascending key order and a ``manifest`` table
with one row per shard.  A shard has three files:

* ``.ids``  the ids of its documents, one after the other, as little-endian
  unsigned 16-bit integers (32-bit if the vocabulary is larger)
* ``.keys`` the distinct document keys in the same order, as 64-bit integers
* ``.index`` a minimal perfect hash from key to position: levels of bit
  arrays in which each key owns one bit, and at that bit's rank the key's
  32-bit fingerprint and the place of its ids

A lookup hashes the key, compares the fingerprint and reads one range.  Files
are written by the tasks under names of their own attempt; only attempts that
Spark accepts appear in the manifest, so a repeated task does no harm.
"""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.llm.library_tokens import text_encoder
from campaignlens.llm.texts import read_documents, slices, tokenizer_json

SHARD_IDS = 32 << 20
READ_IDS = 4 << 20
MANIFEST = ("shard string, first_key bigint, last_key bigint, n_keys bigint, n_ids bigint, "
            "id_bytes int")


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of integer keys (splitmix finaliser)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1000) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """Minimal perfect hash over the distinct keys of one shard."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray,
                 starts: np.ndarray, lengths: np.ndarray):
        self.sizes, self.bits, self.prints = sizes, bits, prints
        self.starts, self.lengths = starts, lengths
        self.taken = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self.rank = np.cumsum(self.taken) - 1
        self.bases = np.concatenate([[0], np.cumsum(sizes)])

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> KeyIndex:
        """Index distinct ``keys``; each level keeps the keys that collide with no other."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = 2 * len(left) + 1
            at = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        index = cls(np.array(sizes, np.int64), np.packbits(taken), np.zeros(len(keys), np.uint32),
                    np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64))
        slots = index.slots(keys)
        index.prints[slots] = fingerprint(keys)
        index.starts[slots], index.lengths[slots] = starts, lengths
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for most keys that are not indexed."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = (mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + self.bases[level]
            hit = self.taken[at]
            out[open_[hit]] = self.rank[at[hit]]
            open_ = open_[~hit]
        return out

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(found, start, length)`` of each key, in ids from the shard's beginning."""
        slots = self.slots(keys)
        found = slots >= 0
        if not len(self.prints):
            return found, slots, slots
        found &= self.prints[slots] == fingerprint(keys)
        return found, self.starts[slots], self.lengths[slots]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=self.bits, prints=self.prints,
                 starts=self.starts, lengths=self.lengths)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        with np.load(io.BytesIO(data)) as saved:
            return cls(*(saved[k] for k in ("sizes", "bits", "prints", "starts", "lengths")))


class _Shard:
    """One open shard of a writing task."""

    def __init__(self, folder: str, id_bytes: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.name = uuid.uuid4().hex
        self.path = f"{root}/{self.name}"
        self.id_bytes, self.n_ids, self.keys, self.lengths = id_bytes, 0, [], []
        self.ids = self.store.open_output_stream(f"{self.path}.ids")

    def add(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.ids.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.n_ids += len(ids)

    def close(self) -> pa.RecordBatch:
        self.ids.close()
        keys, lengths = np.concatenate(self.keys), np.concatenate(self.lengths)
        distinct, first = np.unique(keys, return_index=True)
        starts = np.cumsum(lengths) - lengths
        index = KeyIndex.build(distinct, starts[first], np.add.reduceat(lengths, first))
        for end, data in ((".keys", distinct.astype("<i8").tobytes()), (".index", index.to_bytes())):
            with self.store.open_output_stream(self.path + end) as out:
                out.write(data)
        return pa.record_batch(
            [pa.array([v], t) for v, t in (
                (self.name, pa.string()), (int(keys[0]), pa.int64()), (int(keys[-1]), pa.int64()),
                (len(distinct), pa.int64()), (self.n_ids, pa.int64()), (self.id_bytes, pa.int32()))],
            names=["shard", "first_key", "last_key", "n_keys", "n_ids", "id_bytes"])


def write_token_files(documents: DataFrame, definition: str, folder: str, end_id: int,
                      key: str = "doc_id", text: str = "text",
                      shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending key order.

    Each document ends with ``end_id``; null, empty and blank texts are that
    id alone.  Keys are 64-bit integers.  Documents that share a key lie one
    after the other and a lookup returns the ids of all of them; documents
    without a key are left out, as nothing could look them up.  Returns the
    manifest.
    """
    spark = documents.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encoder, largest_id = text_encoder(shared.value)
        shard, id_bytes = None, 4 if largest_id >> 16 else 2
        for batch in slices(batches):
            sizes, (texts,) = encoder(batch.column(1))
            ids = np.frombuffer(end.join([*texts.to_pylist(), b""]), "<u4")
            keys, lengths = batch.column(0).to_numpy(), sizes + 1
            if shard and shard.n_ids >= shard_ids and shard.keys[-1][-1] != keys[0]:
                yield shard.close()
                shard = None
            shard = shard or _Shard(folder, id_bytes)
            shard.add(keys, lengths, ids)
        if shard:
            yield shard.close()

    ordered = (documents.select(F.col(key).cast("bigint").alias("key"),
                                F.col(text).cast("string").alias("text"))
               .where("key is not null").repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Shards with ``start``, the number of ids in all shards before each."""
    before = (Window.orderBy("first_key", "last_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class ShardReader:
    """Keyed access to the ids of one shard."""

    def __init__(self, folder: str, shard: str, id_bytes: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.path, self.id_bytes = f"{root}/{shard}", id_bytes
        self.index = KeyIndex.from_bytes(self._all(".index"))
        self.ids = self.store.open_input_file(f"{self.path}.ids")

    def _all(self, end: str) -> bytes:
        with self.store.open_input_stream(self.path + end) as f:
            return f.read()

    def keys(self) -> np.ndarray:
        return np.frombuffer(self._all(".keys"), "<i8")

    def read(self, start: int, length: int) -> np.ndarray:
        data = self.ids.read_at(length * self.id_bytes, start * self.id_bytes)
        return np.frombuffer(data, f"<u{self.id_bytes}").astype("<u4")

    def get(self, key: int) -> np.ndarray | None:
        """Ids of one document, or None if the shard does not hold the key."""
        found, start, length = self.index.find(np.array([key], np.int64))
        return self.read(int(start[0]), int(length[0])) if found[0] else None


def stored_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of every stored key's ids, read through the index.

    Returns ``key``, ``start`` (ids before the document in the dataset),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).
    """
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(folder, row["shard"], row["id_bytes"])
                keys = reader.keys()
                found, start, length = reader.index.find(keys)
                if not found.all():
                    raise ValueError(f"shard {row['shard']} misses {int((~found).sum())} keys")
                crcs, i = np.zeros(len(keys), np.int64), 0
                while i < len(keys):
                    end = max(i + 1, int(np.searchsorted(start, start[i] + READ_IDS)))
                    first = int(start[i])
                    block = memoryview(reader.read(first, int(start[end - 1] + length[end - 1]) - first))
                    for k in range(i, end):
                        a = int(start[k]) - first
                        crcs[k] = zlib.crc32(block[a:a + int(length[k])])
                    i = end
                yield pa.record_batch([pa.array(keys), pa.array(start + row["start"]),
                                       pa.array(length), pa.array(crcs)],
                                      names=["key", "start", "n_tokens", "ids_crc32"])

    shards = max(1, manifest.count())
    return manifest.repartitionByRange(shards, "first_key", "shard").mapInArrow(
        read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    target = fresh_output_dir(spark, "token-files")
    manifest = write_token_files(read_documents(spark, folder), tokenizer_json(), target, end_id=2)
    return stored_documents(manifest, target).withColumnRenamed("key", "doc_id")
