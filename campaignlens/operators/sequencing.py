"""Per-key ordered computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task, so a single account holding a large share of the events would
serialise the job.  The operators here split each key into time buckets
(by default the calendar day of ``t``):

1. the per-row work runs in a window partitioned by ``(key, bucket)``;
2. one summary row per ``(key, bucket)`` carries what the next bucket needs
   (last time, counts), and a window over those summaries - at most one row
   per bucket of a key - turns them into offsets;
3. the offsets are joined back on ``(key, bucket)``.

The result equals the single-window computation over the whole key.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GapRule = Callable[[Column, Column], Column]


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def sessionize(df: DataFrame, key: str, ts: str, starts_session: GapRule,
               bucket: Column | None = None, prefix: str = "") -> DataFrame:
    """Split each key's rows into sessions by the gap to the previous time.

    ``starts_session(prev_ts, ts)`` decides whether a row whose previous
    distinct time is ``prev_ts`` opens a new session; the key's first row
    always does.  Adds ``<prefix>is_new_session`` (0/1, shared by rows with
    equal times) and ``<prefix>user_session_id`` (1, 2, ... per key).
    Rows with a null ``ts`` must be removed beforehand.
    """
    b = "_bucket"
    data = df.withColumn(b, F.to_date(F.col(ts)) if bucket is None else bucket)
    kb = [key, b]
    w_local = Window.partitionBy(*kb).orderBy(ts)
    prev = F.lag(ts).over(w_local)
    data = (data
            .withColumn("_prev", prev)
            .withColumn("_raw", F.when(F.col("_prev").isNotNull()
                                       & starts_session(F.col("_prev"), F.col(ts)), 1)
                        .otherwise(0))
            .withColumn("_run", F.sum("_raw").over(w_local)))
    summary = (data.groupBy(*kb)
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                    F.sum("_raw").alias("_n_local")))
    w_b = Window.partitionBy(key).orderBy(b)
    summary = (summary
               .withColumn("_prev_last", F.lag("_last").over(w_b))
               .withColumn("_first_new",
                           F.when(F.col("_prev_last").isNull()
                                  | starts_session(F.col("_prev_last"), F.col("_first")), 1)
                           .otherwise(0))
               .withColumn("_offset", F.coalesce(
                   F.sum(F.col("_first_new") + F.col("_n_local"))
                   .over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*kb, "_first_new", "_offset"))
    out = data.join(summary, kb)
    new_raw = F.when(F.col("_prev").isNull(), F.col("_first_new")).otherwise(F.col("_raw"))
    out = (out
           .withColumn(prefix + "is_new_session",
                       F.max(new_raw).over(Window.partitionBy(*kb, ts)).cast("int"))
           .withColumn(prefix + "user_session_id",
                       (F.col("_offset") + F.col("_first_new") + F.col("_run")).cast("bigint")))
    return out.drop(b, "_prev", "_raw", "_run", "_first_new", "_offset")


def number_within_key(df: DataFrame, key: str, order: Sequence[Column],
                      bucket: Column, name: str) -> DataFrame:
    """``row_number()`` per key ordered by ``(bucket, *order)``, without one
    task per key.

    ``bucket`` must be non-decreasing in the intended order (for example the
    day of the ordering time), so the number is the count of rows in earlier
    buckets of the key plus the local row number inside the bucket.
    """
    b = "_nbucket"
    data = df.withColumn(b, bucket)
    kb = [key, b]
    data = data.withColumn("_local", F.row_number().over(
        Window.partitionBy(*kb).orderBy(*order)))
    counts = data.groupBy(*kb).agg(F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(key).orderBy(b)
    counts = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (data.join(counts.select(*kb, "_offset"), kb)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop(b, "_local", "_offset"))


def _bucket_of(col: Column, bounds: Sequence[int]) -> Column:
    """Index of the range of ``bounds`` holding ``col``, as a balanced
    ``CASE`` tree (monotone in ``col``)."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(col < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))
    return build(0, len(bounds))


MAX_RANGES = 256


def range_bounds(df: DataFrame, col: str, n_ranges: int | None = None) -> list:
    """Approximate quantile bounds of a numeric column (one small job).

    By default there are as many ranges as shuffle partitions, up to
    ``MAX_RANGES``: more could not run at the same time.
    """
    n_ranges = n_ranges or min(MAX_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(col, probs, 10000).alias("q")).first()
    qs = row["q"] if row is not None and row["q"] is not None else []
    return sorted(set(v for v in qs if v is not None))


def global_numbering(keys_and_counts: DataFrame, key: str, count: str,
                     bounds: Sequence | None = None, name: str = "_base",
                     total: str | None = None) -> DataFrame:
    """For one row per ``key`` with a row ``count``, add ``name`` = the total
    count of all smaller keys (an exclusive prefix sum in key order).

    Keys are cut into ranges at quantile ``bounds``; each range computes its
    own prefix sum in its own window, and the per-range totals - a few
    hundred rows, broadcast - shift them into one global sequence.  No step
    puts more than one range into a task.  Null keys must be removed first.
    """
    if bounds is None:
        bounds = range_bounds(keys_and_counts, key)
    r = "_range"
    data = keys_and_counts.withColumn(r, _bucket_of(F.col(key), bounds))
    totals = data.groupBy(r).agg(F.sum(count).alias("_total"))
    # One row per range: the window over all ranges is bounded by len(bounds)+1.
    totals = (totals
              .withColumn("_range_offset", F.coalesce(F.sum("_total").over(
                  Window.orderBy(r).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_all", F.sum("_total").over(Window.partitionBy())))
    w = Window.partitionBy(r).orderBy(key)
    data = data.withColumn("_in_range", F.coalesce(
        F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = (data.join(F.broadcast(totals.select(r, "_range_offset", "_all")), r)
           .withColumn(name, (F.col("_range_offset") + F.col("_in_range")).cast("bigint")))
    if total is not None:
        out = out.withColumn(total, F.col("_all").cast("bigint"))
    return out.drop(r, "_in_range", "_range_offset", "_all")


def rank_positions(df: DataFrame, value: str, tie: str, name: str,
                   total: str | None = None) -> DataFrame:
    """Position 1..N of every row in the order ``(value, tie)``, with ``tie``
    unique and non-null; optionally the row count N as ``total``.

    The rows before each distinct ``value`` come from a prefix sum over the
    distinct values (:func:`global_numbering`); the position among rows of
    an equal value is numbered in ranges of ``tie``, so even one value held
    by most rows is split over many tasks.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    before = global_numbering(counts, value, "_c", name="_before", total=total)
    tie_bounds = range_bounds(df, tie)
    numbered = number_within_key(df, value, [F.col(tie)], _bucket_of(F.col(tie), tie_bounds),
                                 "_within")
    keep = [value, "_before"] + ([total] if total else [])
    return (numbered.join(before.select(*keep), value)
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_before", "_within"))


def ntile_of(position: str, total: str, n: int) -> Column:
    """``ntile(n)`` from a 1-based position and the row count: groups differ
    in size by at most one, the larger ones first."""
    p, t = F.col(position), F.col(total)
    q = F.floor(t / n)
    r = t - q * n
    edge = r * (q + 1)
    return (F.when(p <= edge, F.floor((p - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((p - edge - 1) / q) + 1)).cast("int")


def add_global_session_id(sessionized: DataFrame, key: str = "uuid",
                          session: str = "user_session_id",
                          name: str = "global_session_id") -> DataFrame:
    """Number all ``(key, session)`` pairs 1..N by key, then session.

    ``session`` must number each key's sessions 1, 2, ... without gaps.
    """
    per_key = sessionized.groupBy(key).agg(F.max(session).alias("_n_sessions"))
    base = global_numbering(per_key, key, "_n_sessions")
    return (sessionized.join(base.select(key, "_base"), key)
            .withColumn(name, (F.col("_base") + F.col(session)).cast("bigint"))
            .drop("_base"))
