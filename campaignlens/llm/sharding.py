"""Deal documents into shards of equal row counts by balanced label propagation.

Documents with equal texts are linked.  Every document begins with a shard
drawn from its key, as its label.  Then linked documents move to the shard that
holds most of their neighbours, within quotas: a shard takes no more linked
documents than it has places.  Those that are turned away ask again, for the
next shard of their neighbours or for any with room.  Documents without links
yield their places and fill what remains, which makes the counts exact.

Neighbours of equal text all see the same labels, so a group of them asks as one.
Each round is a few DataFrame operations over the groups that have not settled.
The driver sees one row per shard and round, the groups so large that only a
bounded number of them can exist, and the last few that no round has settled.
A group is parted only if no shard has room for it.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.config import shared_dir
from campaignlens.llm.texts import read_documents
from campaignlens.operators.sequencing import number_within_key

SHARDS = 16
SPLITS = 64
# A group of at least this part of a shard is large; all shards hold at most this many times as many.
LARGE_PART = 64
PART = ("link", "first", "last", "shard")


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SPLITS))


def by_number(number: Column, ends: list[int]) -> Column:
    """The shard of a row numbered from 1, if shard ``s`` takes the numbers up to ``ends[s]``."""
    shard = F.lit(len(ends) - 1)
    for s in reversed(range(len(ends) - 1)):
        shard = F.when(number <= ends[s], s).otherwise(shard)
    return shard


def linked_groups(rows: DataFrame) -> DataFrame:
    """Groups of linked rows: ``link``, ``n`` and ``near``, their shards with the most members first."""
    per_shard = rows.where("link is not null").groupBy("link", "label").agg(F.count("*").alias("n"))
    # Equal counts are ordered by a hash, or every tie would go to the same shard.
    shard = F.struct((-F.col("n")).alias("fewer"), F.xxhash64("link", "label").alias("tie"), "label")
    return (per_shard.groupBy("link").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(shard)).alias("near"))
            .where("n > 1").select("link", "n", F.col("near.label").alias("near")))


def propagate(groups: DataFrame, rooms: list[int], turn: int) -> DataFrame:
    """One round: ``groups`` with the shard each asks for, and whether it is ``taken``.

    Larger groups go first.  Without room at a neighbour, a group asks for a
    shard drawn in proportion to the rooms, or for the roomiest.
    """
    room = F.array(*[F.lit(r).cast("bigint") for r in rooms])
    drawn = by_number(F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(max(1, sum(rooms)))) + 1, list(accumulate(rooms)))
    roomiest = F.lit(rooms.index(max(rooms)))
    choices = F.concat(F.col("near"), F.array(drawn, roomiest))
    asked = groups.withColumn("shard", F.get(F.filter(choices, lambda s: F.get(room, s) >= F.col("n")), F.lit(0)))
    # What stands before each group at its shard, summed in separate tasks per size class and hash.
    size_class = F.lit(64) - F.floor(F.log2(F.col("n"))).cast("int")
    asked = asked.withColumn("class", size_class * SPLITS + _bucket("link"))
    earlier = Window.partitionBy("shard").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("shard", "class").orderBy("link")
    classes = (asked.where("shard is not null").groupBy("shard", "class").agg(F.sum("n").alias("n"))
               .select("shard", "class", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    filled = F.col("before") + F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (asked.join(F.broadcast(classes), ["shard", "class"], "left")
            .select("link", "n", "near", "shard", F.coalesce(filled <= F.get(room, F.col("shard")), F.lit(False)).alias("taken")))


def settle(groups: list, rooms: list[int]) -> list[tuple[int, int, int, int]]:
    """Shards of a few groups, the largest first, as in ``PART``: link, first and last member, shard.

    Uses up ``rooms``.  A group that fits nowhere fills the roomiest shards.
    """
    parts = []
    for group in sorted(groups, key=lambda g: (-g.n, g.link)):
        placed = 0
        while placed < group.n:
            rest = group.n - placed
            fitting = [s for s, room in enumerate(rooms) if room >= rest]
            near = [s for s in group.near if s in fitting]
            shard = (near or sorted(fitting, key=rooms.__getitem__) or [rooms.index(max(rooms))])[0]
            taken = min(rest, rooms[shard])
            parts.append((group.link, placed + 1, placed + taken, shard))
            rooms[shard] -= taken
            placed += taken
    return parts


def assign_shards(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  shards: int = SHARDS) -> DataFrame:
    """Shard and position of every document; shard sizes differ by one row at most.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0, without gaps within a shard).
    Rows of equal text are linked, null texts are not.  Repeated rows are
    placed like any others; other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(
        F.col(key).alias("key"), (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.when(F.col(text).isNotNull(), F.xxhash64(body, F.crc32(body))).alias("link"),
        F.pmod(F.xxhash64(F.col(key), F.lit("label")), F.lit(shards)).cast("int").alias("label")).checkpoint()
    total = rows.count()
    rooms = [total // shards + (s < total % shards) for s in range(shards)]

    groups = linked_groups(rows).checkpoint()
    large = F.col("n") * LARGE_PART >= max(rooms)
    parts = settle(groups.where(large).collect(), rooms)
    waiting, settled, turn = groups.where(~large), groups.select("link", F.lit(0).alias("shard")).limit(0), 0
    while waiting.count() > LARGE_PART * shards:
        asked = propagate(waiting, rooms, turn).checkpoint()
        for shard, n in asked.where("taken").groupBy("shard").agg(F.sum("n")).collect():
            rooms[shard] -= n
        settled = settled.unionByName(asked.where("taken").select("link", "shard"))
        waiting, turn = asked.where("not taken").select("link", "n", "near"), turn + 1
    parts += settle(waiting.collect(), rooms)

    # Few enough to be sent to all tasks, so that a very large group is not joined in one.
    known = F.broadcast(spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([dict(zip(PART, part)) for part in parts])),
        "array<struct<link:bigint,first:bigint,last:bigint,shard:int>>"))))
    members = number_within_key(rows.join(known.select("link").distinct(), "link", "left_semi"), "link",
                                [F.col("key")], _bucket("key"), "member")
    moved = members.join(known, "link").where("member between first and last")
    others = rows.join(known.select("link").distinct(), "link", "left_anti")
    columns = ["key", "size", "text_crc32", "shard"]
    others = (others.where("link is not null").join(settled, "link", "left").select(*columns)
              .unionByName(others.where("link is null").withColumn("shard", F.lit(None).cast("int")).select(*columns))
              .checkpoint())
    # Documents without links fill the remaining places in the order of a number.
    alone = number_within_key(others.where("shard is null").withColumn("all", F.lit(0)), "all", [F.col("key")],
                              F.pmod(F.xxhash64("key"), F.lit(SPLITS * shards)), "member")
    alone = alone.withColumn("shard", by_number(F.col("member"), list(accumulate(rooms))))
    placed = (moved.select(*columns).unionByName(others.where("shard is not null"))
              .unionByName(alone.select(*columns)).checkpoint())
    return (number_within_key(placed, "shard", [F.col("key")], _bucket("key"), "slot")
            .select(F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("slot") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts."""
    return assign_shards(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
