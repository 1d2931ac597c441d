"""Byte-pair encoding and decoding of whole documents.

The merge order comes from a segment tree over the ranks of adjacent symbol
pairs: its root holds the leftmost pair of lowest rank, a merge changes at
most three leaves, and each change climbs one path to the root.  A word of n
bytes costs O(n log n), also when it is millions of bytes long.  The trees of
many words are kept side by side in numpy arrays and advance together.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.subwords import MARKS, TextEncoder, byte_letters
from campaignlens.llm.texts import read_documents, slices, tokenizer_json

NONE = np.iinfo(np.int64).max
BLOCK_CELLS = 1 << 22


class PairEncoder:
    """Encoder and decoder for one vocabulary with word-end symbols."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        end = data["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        key = left << 32 | right
        self.order = np.argsort(key, kind="stable")
        self.keys = key[self.order]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = pa.array([names.get(i, "").encode() for i in range(max(names) + 1)], pa.binary())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair in the merge list; NONE if it is not in it."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word of a block; words are rows, padded on the right.

        Returns the symbols, with -1 where one was merged away or is padding.
        """
        n, width = symbols.shape
        columns = np.arange(width)
        following = np.minimum(columns + 1, width - 1)
        pair = self.rank(symbols, symbols[:, following])
        pair[columns[None, :] + 1 >= lengths[:, None]] = NONE
        leaves = np.where(pair == NONE, NONE, pair * width + columns)
        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:] = leaves
        for size in (width >> k for k in range(1, width.bit_length())):
            tree[:, size:2 * size] = np.minimum(tree[:, 2 * size:4 * size:2],
                                                tree[:, 2 * size + 1:4 * size:2])
        after = np.tile(columns + 1, (n, 1))
        before = np.tile(columns - 1, (n, 1))
        symbols = np.where(columns[None, :] < lengths[:, None], symbols, -1)
        tree, symbols = tree.reshape(-1), symbols.reshape(-1)
        after, before = after.reshape(-1), before.reshape(-1)
        ends = lengths

        def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
            base, node = rows * (2 * width), leaf + width
            tree[base + node] = value
            while node[0] > 1:
                node = node >> 1
                tree[base + node] = np.minimum(tree[base + 2 * node], tree[base + 2 * node + 1])

        rows = np.arange(n)
        while True:
            best = tree[rows * (2 * width) + 1]
            rows, best = rows[best != NONE], best[best != NONE]
            if not len(rows):
                return symbols.reshape(n, width)
            at, rank = best % width, best // width
            base = rows * width
            gone = after[base + at]
            nxt = after[base + gone]
            symbols[base + at] = new = self.merged[rank]
            symbols[base + gone] = -1
            after[base + at] = nxt
            put(rows, gone, np.full(len(rows), NONE))
            inside = nxt < ends[rows]
            before[(base + nxt)[inside]] = at[inside]
            right = symbols[base + np.where(inside, nxt, 0)]
            r = np.where(inside, self.rank(new, right), NONE)
            put(rows, at, np.where(r == NONE, NONE, r * width + at))
            prev = before[base + at]
            has = prev >= 0
            if has.any():
                r = self.rank(symbols[(base + prev)[has]], new[has])
                put(rows[has], prev[has], np.where(r == NONE, NONE, r * width + prev[has]))

    def encode(self, pieces: pa.Array) -> list[pa.Array]:
        """Ids (little-endian unsigned 32-bit integers) and decoded text of each piece."""
        offsets = np.frombuffer(pieces.buffers()[1] or bytes(4), np.int32)[
            pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        lengths = np.diff(offsets)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        ids, sizes, order = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            step = max(1, BLOCK_CELLS // int(width))
            for k in range(0, len(members), step):
                block = members[k:k + step]
                size = lengths[block]
                at = np.minimum(np.arange(width), size[:, None] - 1) + offsets[block][:, None]
                symbols = self.inner[data[at]]
                symbols[np.arange(len(block)), size - 1] = self.last[data[offsets[block] + size - 1]]
                if width > 1:
                    symbols = self.merge(symbols, size)
                kept = symbols >= 0
                ids.append(symbols[kept])
                sizes.append(kept.sum(1))
                order.append(block)
        ids, sizes, order = map(np.concatenate, (ids, sizes, order))
        for mark, i in zip(MARKS, self.special.values()):
            place = pc.index(pieces, mark).as_py()
            if place >= 0:
                k = int(np.flatnonzero(order == place)[0])
                ids[int(sizes[:k].sum())] = i
        lists = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        packed = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer((lists.to_numpy() * 4).astype(np.int32)),
                                      pa.py_buffer(ids.astype("<u4"))])
        shown = pc.binary_join(pa.LargeListArray.from_arrays(lists, self.names.take(pa.array(ids))),
                               pa.scalar(b" "))
        back = pa.array(np.argsort(order))
        return [packed.take(back), shown.take(back)]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    pairs = PairEncoder(definition)
    return TextEncoder(pairs.encode, list(pairs.special))


def encode_and_decode(documents: DataFrame, definition: str, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode each whole text and decode the ids again.

    ``definition`` is the tokenizer's JSON text.  Returns ``key``,
    ``token_ids`` (binary, little-endian unsigned 32-bit integers) and
    ``decoded`` (the tokens of these ids, separated by a space).  Null,
    empty and blank texts have no ids.  Rows are independent: repeated rows
    give repeated results, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder = text_encoder(shared.value)
        for batch in slices(batches):
            _, (ids, shown) = encoder(batch.column(1), (b"", b" "))
            yield pa.record_batch([batch.column(0), ids, shown.cast(pa.string())],
                                  names=["key", "token_ids", "decoded"])

    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    out = source.mapInArrow(encode, f"key {kind}, token_ids binary, decoded string")
    return out.withColumnRenamed("key", key)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's ids and decoded text."""
    encoded = encode_and_decode(read_documents(spark, folder), tokenizer_json())
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
