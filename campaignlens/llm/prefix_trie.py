"""A trie of the turns that conversations begin with, to see what a prompt cache saves.

Each conversation is a path of turn codes.  The distinct paths are sorted and
cut into blocks, and each block grows a ternary search tree from its middle path
outwards.  A node is finished where all its conversations lie in one block.
Only nodes on a block's first and last path can continue in a neighbour; they
go on as two paths that carry what was counted so far, and a next pass over
these few paths puts them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import stored

CODE_CHARS = 32
BLOCK_TURNS = 100_000
BLOCK_PATHS = 16
NO_ENDS = hashlib.sha256().hexdigest()
NO_MEMBER = (1 << 63) - 1

COUNTS = pa.struct([("n", pa.int64()), ("least", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()),
                    ("saved", pa.int64()), ("ends", pa.string())])
PATH = pa.schema([("path", pa.string()), ("words", pa.list_(pa.int32())), ("first", pa.int32()),
                  ("counts", pa.list_(COUNTS))])
NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                  ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                  ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.string()),
                  ("parent_key", pa.string())])
GROWN = pa.schema([*NODE, *PATH])
PATH_DDL = ("path string, words array<int>, first int, counts array<struct<n: bigint, least: bigint, "
            "children: bigint, leaves: bigint, saved: bigint, ends: string>>")
GROWN_DDL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
             "n_leaves bigint, saved_tokens bigint, ends_sha256 string, key string, parent_key string, " + PATH_DDL)


class TurnTree:
    """Ternary search tree over turn codes; node 0 is the root, and parents come before their children."""

    def __init__(self):
        self.code, self.parent, self.words = [-1], [-1], [0]
        self.below, self.left, self.right = [-1], [-1], [-1]
        self.n, self.least, self.children, self.leaves, self.saved, self.ends = [0], [NO_MEMBER], [0], [0], [0], [None]

    def _add(self, links: list[int], at: int, code: int, parent: int, words: int) -> int:
        links[at] = node = len(self.code)
        for column, value in ((self.code, code), (self.parent, parent), (self.words, words), (self.below, -1),
                              (self.left, -1), (self.right, -1), (self.n, 0), (self.least, NO_MEMBER),
                              (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.ends, None)):
            column.append(value)
        return node

    def insert(self, codes: list[int], words: list[int]) -> list[int]:
        """The nodes along a path, from the root on."""
        trail = [0]
        for code, n_words in zip(codes, words):
            parent = trail[-1]
            links, at = self.below, parent
            while links[at] >= 0 and self.code[links[at]] != code:
                at = links[at]
                links = self.left if code < self.code[at] else self.right
            trail.append(links[at] if links[at] >= 0 else self._add(links, at, code, parent, n_words))
        return trail

    def count(self, node: int, n: int, least: int, children: int, leaves: int, saved: int, ends: str | None) -> None:
        self.n[node] += n
        self.least[node] = min(self.least[node], least)
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved
        self.ends[node] = self.ends[node] or ends

    def counts(self, node: int) -> dict:
        return dict(zip(COUNTS.names, (self.n[node], self.least[node], self.children[node], self.leaves[node],
                                       self.saved[node], self.ends[node])))


def middle_first(n: int) -> Iterator[int]:
    """0 to n-1, the middle one first, then the middles of both halves and so on."""
    spans = [(0, n)]
    for a, b in spans:
        if a < b:
            middle = (a + b) // 2
            yield middle
            spans += [(a, middle), (middle + 1, b)]


def grow(rows: list[dict], alone: bool, keyed: bool) -> pa.RecordBatch:
    """Finished nodes of a block of sorted paths, and the paths that neighbours may share.

    ``alone`` says that the block has no neighbours.  With ``keyed``, nodes
    carry the key by which nodes finished earlier name them as their parent.
    """
    tree = TurnTree()
    turns = [[r["path"][i:i + CODE_CHARS] for i in range(0, len(r["path"]), CODE_CHARS)] for r in rows]
    names = sorted({t for path in turns for t in path})
    codes = {name: i for i, name in enumerate(names)}
    trails = {}
    for i in middle_first(len(rows)):
        trail = tree.insert([codes[t] for t in turns[i]], rows[i]["words"])
        for node, counts in zip(trail[rows[i]["first"]:], rows[i]["counts"]):
            tree.count(node, **counts)
        if i in (0, len(rows) - 1):
            trails[i] = trail
    shared = set() if alone else {node for trail in trails.values() for node in trail}

    depth, key = [0] * len(tree.code), [""] * len(tree.code)
    for node in range(1, len(tree.code)):
        depth[node] = depth[tree.parent[node]] + 1
        if keyed or node in shared:
            name = key[tree.parent[node]] + names[tree.code[node]]
            key[node] = hashlib.blake2b(name.encode(), digest_size=16).hexdigest()
    finished = []
    for node in range(len(tree.code) - 1, -1, -1):
        if node in shared:
            continue
        tree.leaves[node] += not tree.children[node]
        tree.saved[node] += (tree.n[node] - 1) * tree.words[node]
        parent = tree.parent[node]
        if parent >= 0:
            tree.count(parent, tree.n[node], tree.least[node], 1, tree.leaves[node], tree.saved[node], None)
        finished.append(node)
    nodes = []
    for node in finished:
        parent = tree.parent[node]
        nodes.append((tree.least[node], depth[node], None if parent < 0 or parent in shared else tree.least[parent],
                      tree.n[node], tree.children[node], tree.leaves[node], tree.saved[node],
                      tree.ends[node] or NO_ENDS, key[node] if keyed else None,
                      key[parent] if parent in shared else None, None, None, None, None))
    if not alone:
        for i in sorted(trails):
            first = next((d for d, (a, b) in enumerate(zip(trails[0], trails[i])) if a != b), len(trails[0])) if i else 0
            nodes.append((None,) * len(NODE) + (rows[i]["path"], rows[i]["words"], first,
                                                [tree.counts(node) for node in trails[i][first:]]))
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*nodes), GROWN.types)], schema=GROWN)


def grow_blocks(alone: bool, keyed: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= BLOCK_TURNS and len(rows) >= BLOCK_PATHS and not alone:
                    yield grow(rows, alone, keyed)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["counts"]) + len(row["words"])
        if rows:
            yield grow(rows, alone, keyed)
    return run


def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for neighbouring conversations with equal paths, with their ids as text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        path, words, conversation = batch.columns
        new = np.concatenate([[True], pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False)])
        starts = np.flatnonzero(new)
        edges = pa.array([*starts, batch.num_rows], pa.int32())
        ids = pc.binary_join(pa.ListArray.from_arrays(edges, conversation.cast(pa.string())), ",")
        yield pa.record_batch([path.take(starts), words.take(starts), conversation.take(starts),
                               pa.array(np.diff(edges), pa.int64()), ids],
                              names=["path", "words", "least", "n", "ids"])


def digest_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct path; its members' ids are hashed as they pass by."""
    def rows():
        for batch in batches:
            yield from batch.to_pylist()

    def finished(done: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(done, schema=PATH)

    done = []
    for path, parts in groupby(rows(), lambda r: r["path"]):
        digest, n, head = hashlib.sha256(), 0, None
        for part in parts:
            digest.update((("," if head else "") + part["ids"]).encode())
            head = head or part
            n += part["n"]
        counts = dict(n=n, least=head["least"], children=0, leaves=0, saved=0, ends=digest.hexdigest())
        done.append(dict(path=path, words=head["words"], first=len(head["words"]), counts=[counts]))
        if len(done) == 1_000:
            yield finished(done)
            done = []
    yield finished(done)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    A node is named by ``depth`` and ``conv_id``, the least of the conversations
    that begin with it.  ``n_convs`` counts them, ``n_children`` the ways they go
    on, ``n_leaves`` the childless nodes at or below it, and ``saved_tokens`` the
    words that need no second reading if each node at or below it is read once.
    ``ends_sha256`` digests the comma-joined ids of the conversations that end there.

    ``conversations`` may list further ids, so that conversations without turns
    count too.  Turns are ordered by number, a missing one first, and rows with
    the same number by a hash of role and text.  Null roles and texts are empty,
    rows without an id are left out, and without conversations there are no
    nodes.  A conversation travels as one row of some 40 bytes a turn.
    """
    who, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    code = F.substring(F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, said), 256), 1, CODE_CHARS)
    rows = turns.select(F.col(conversation).cast("bigint").alias("conversation"), F.struct(
        F.col(turn).cast("bigint").alias("turn"), code.alias("code"),
        F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).cast("bigint").alias("conversation")),
                                allowMissingColumns=True)
    paths = (rows.where("conversation is not null").groupBy("conversation")
             .agg(F.sort_array(F.collect_list("said")).alias("said"))
             .select(F.array_join("said.code", "").alias("path"), F.col("said.words").alias("words"), "conversation"))
    listed = (paths.repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
              .mapInArrow(list_members, "path string, words array<int>, least bigint, n bigint, ids string"))
    distinct = (listed.repartitionByRange("path").sortWithinPartitions("path", "least")
                .mapInArrow(digest_members, PATH_DDL))

    grown = [stored(distinct.mapInArrow(grow_blocks(alone=False, keyed=False), GROWN_DDL), "trie-nodes")]
    while True:
        shared = grown[-1].where("path is not null").select(*PATH.names)
        n, size = shared.agg(F.count("*"), F.sum(F.size("counts") + F.size("words"))).first()
        blocks = min((size or 0) // BLOCK_TURNS, n // BLOCK_PATHS)
        if not n:
            break
        dealt = shared.repartitionByRange(blocks, "path") if blocks > 1 else shared.coalesce(1)
        grown.append(stored(dealt.sortWithinPartitions("path").mapInArrow(
            grow_blocks(alone=blocks <= 1, keyed=True), GROWN_DDL), "trie-nodes"))

    nodes = grown[0]
    for more in grown[1:]:
        nodes = nodes.unionByName(more)
    nodes = nodes.where("path is null").select(*NODE.names)
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    columns = NODE.names[:-2]
    return nodes.where("parent_key is null").select(*columns).unionByName(
        nodes.where("parent_key is not null").join(parents, "parent_key")
        .withColumn("parent_conv_id", F.col("found")).select(*columns))
