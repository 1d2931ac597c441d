"""Ordered sweeps per key, split into buckets so that no key needs one task.

Each helper computes a window over ``(key, bucket)`` plus a window over one
summary row per ``(key, bucket)``; ``bucket`` must be non-decreasing in the
sweep order (typically the day of the ordering time), and the summaries of a
key number at most its buckets.  See :mod:`campaignlens.operators.sequencing`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _split(df: DataFrame, key: str | Sequence[str], bucket: Column):
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn("_ib", bucket), keys, keys + ["_ib"]


def max_before(df: DataFrame, key, bucket: Column, order: Sequence[Column],
               value: str, name: str) -> DataFrame:
    """``name`` = max of ``value`` over the key's rows strictly before each
    row in the order ``(bucket, *order)``; null for the first row."""
    data, keys, kb = _split(df, key, bucket)
    w = Window.partitionBy(*kb).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("_local_max", F.max(value).over(w))
    summary = data.groupBy(*kb).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*kb, F.max("_bmax").over(wb).alias("_prev_max"))
    return (data.join(summary, kb)
            .withColumn(name, F.greatest("_local_max", "_prev_max"))
            .drop("_ib", "_local_max", "_prev_max"))


def running_sum(df: DataFrame, key, bucket: Column, order: Sequence[Column],
                value: str, name: str) -> DataFrame:
    """``name`` = sum of ``value`` over the key's rows up to and including
    each row in the order ``(bucket, *order)`` (a ROWS frame)."""
    data, keys, kb = _split(df, key, bucket)
    w = Window.partitionBy(*kb).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    data = data.withColumn("_local_sum", F.sum(value).over(w))
    summary = data.groupBy(*kb).agg(F.sum(value).alias("_bsum"))
    wb = Window.partitionBy(*keys).orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*kb, F.coalesce(F.sum("_bsum").over(wb), F.lit(0)).alias("_offset"))
    return (data.join(summary, kb)
            .withColumn(name, F.col("_offset") + F.col("_local_sum"))
            .drop("_ib", "_local_sum", "_offset"))


def next_row(df: DataFrame, key, bucket: Column, order: Sequence[Column],
             values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><v>`` = ``v`` of the key's next row in the order
    ``(bucket, *order)``, and ``<prefix>exists``."""
    data, keys, kb = _split(df, key, bucket)
    w = Window.partitionBy(*kb).orderBy(*order)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    data = data.withColumn("_next_local", F.lead(packed).over(w))
    order_key = F.struct(*order)
    summary = data.groupBy(*kb).agg(F.min_by(packed, order_key).alias("_bfirst"))
    wb = Window.partitionBy(*keys).orderBy("_ib")
    summary = summary.select(*kb, F.lead("_bfirst").over(wb).alias("_next_bucket"))
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_bucket"))
    out = data.join(summary, kb).withColumn("_next", nxt)
    for v in values:
        out = out.withColumn(prefix + v, F.col("_next")[v])
    return (out.withColumn(prefix + "exists", F.col("_next").isNotNull())
            .drop("_ib", "_next_local", "_next_bucket", "_next"))


def days_spanned(start: Column, end: Column) -> Column:
    """Array of the calendar days from ``start`` to ``end`` (inclusive)."""
    return F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY"))


def containment_pairs(sessions: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows of one user where b contains a and the ids differ.

    Bounds are inclusive and null bounds never match; repeated rows give
    repeated pairs.  When a's start precedes its end, every container b
    covers a's start day, so b is spread over the days it spans and the pair
    search is an equi-join on ``(uuid, day)``: the work per user grows with
    the sessions of one day, not of a whole history.  A bad record, whose end
    precedes its start, is contained by all intervals that meet the time
    between its end and its start; it is spread over these days instead, and
    such a pair is taken on the first day that both share.
    """
    s = sessions.where(F.col("uuid").isNotNull() & F.col("session_start").isNotNull()
                       & F.col("session_end").isNotNull())
    a = s.select("uuid", "session_id", "session_start", "session_end")
    b = s.select(F.col("uuid").alias("b_uuid"), F.col("session_id").alias("container_session_id"),
                 F.col("session_start").alias("b_start"), F.col("session_end").alias("b_end"))
    contains = ((F.col("session_start") >= F.col("b_start"))
                & (F.col("session_end") <= F.col("b_end"))
                & (F.col("session_id") != F.col("container_session_id")))
    start, end, b_start, b_end = (F.col(c) for c in ("session_start", "session_end", "b_start", "b_end"))
    a_days = a.withColumn("_day", F.explode(F.when(start <= end, F.array(F.to_date(start)))
                                            .otherwise(days_spanned(end, start))))
    b_days = b.withColumn("_b_day", F.explode(F.when(b_start <= b_end, days_spanned(b_start, b_end))
                                              .otherwise(F.array(F.to_date(b_start)))))
    shared_first = ((start <= end) | (b_start > b_end)
                    | (F.col("_day") == F.greatest(F.to_date(b_start), F.to_date(end))))
    return (a_days.join(b_days, (F.col("uuid") == F.col("b_uuid")) & (F.col("_day") == F.col("_b_day")))
            .where(contains & shared_first)
            .select("uuid", "session_id", "session_start", "session_end", "container_session_id"))
