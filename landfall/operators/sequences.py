"""Per-key sequence operators (sessions, silence gaps, sliding windows).

A naive window function sorts every row of a key in one task, which stalls
on a key holding a large share of the data.  These operators first reduce
rows to per-(key, time bucket) summaries with partial aggregation, then run
the sequential logic on the small bucket table.  The bucket width is chosen
so the result is exact: for sessions it equals the session gap (readings in
one bucket are always in one session); for silence gaps it equals the
minimum gap (no gap can hide inside a bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_MICRO = 1_000_000


def _bucket(ts: str, width_s: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / (width_s * _MICRO))


def _bucket_table(df: DataFrame, key: str, ts: str, width_s: int) -> DataFrame:
    return (df.groupBy(key, _bucket(ts, width_s).alias("_b"))
            .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count("*").alias("_n")))


def sessions(df: DataFrame, key: str, ts: str, gap_s: int) -> DataFrame:
    """``key, session_start, session_end, events``: runs of events closer than ``gap_s``.

    A gap of ``gap_s`` or more starts a new session; ``session_end`` is the
    last event plus ``gap_s``.
    """
    b = _bucket_table(df.where(F.col(ts).isNotNull()), key, ts, gap_s)
    w = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = prev_last.isNull() | (
        F.unix_micros(F.col("_first")) - F.unix_micros(prev_last) >= gap_s * _MICRO)
    b = b.withColumn("_new", starts.cast("int"))
    b = b.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (b.groupBy(key, "_sid")
            .agg(F.min("_first").alias("session_start"),
                 (F.max("_last") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"),
                 F.sum("_n").alias("events"))
            .drop("_sid"))


def silence_gaps(df: DataFrame, key: str, ts: str, min_gap_s: int) -> DataFrame:
    """``key, gap_start, gap_end, gap_seconds`` for consecutive events more than ``min_gap_s`` apart."""
    b = _bucket_table(df.where(F.col(ts).isNotNull()), key, ts, min_gap_s)
    w = Window.partitionBy(key).orderBy("_b")
    b = b.withColumn("gap_start", F.lag("_last").over(w))
    micros = F.unix_micros(F.col("_first")) - F.unix_micros(F.col("gap_start"))
    return (b.where(F.col("gap_start").isNotNull() & (micros > min_gap_s * _MICRO))
            .select(key, "gap_start", F.col("_first").alias("gap_end"),
                    F.floor(micros / _MICRO).cast("long").alias("gap_seconds")))


def sliding_sums(df: DataFrame, key: str, ts: str, size_s: int, slide_s: int,
                 measures: dict[str, Column]) -> DataFrame:
    """Per key and sliding window ``[s, s + size_s)``, sums of ``measures``.

    Windows start at every multiple of ``slide_s`` since the epoch.  Rows are
    first summed per slide-sized slice (partial aggregation), then each
    slice is added to the ``size_s / slide_s`` windows that contain it, so
    the fan-out applies to slices, not rows.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    per_slice = df.groupBy(key, _bucket(ts, slide_s).alias("_s")).agg(
        *[F.sum(m).alias(name) for name, m in measures.items()])
    k = size_s // slide_s
    fanned = per_slice.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.timestamp_micros(((F.col("_s") - F.col("_k")) * slide_s * _MICRO).cast("long"))
    out = fanned.groupBy(key, start.alias("window_start")).agg(
        *[F.sum(name).alias(name) for name in measures])
    return out.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS"))
