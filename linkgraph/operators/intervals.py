"""Interval overlap counting without forming pairs.

For closed intervals ``[start, end]`` (NULL end = still open) grouped by a key,
the number of other intervals overlapping interval ``i`` is

    #{j : start_j <= end_i} - #{j : end_j < start_i} - 1.

The intervals of a key are dealt to one task, which runs through their starts and
ends in order of time.  Keys with very many intervals go another way: their starts and
ends are first counted by instant, where the intervals lie.  Running sums over a key's
instants then go slice by slice of time, each carrying on from the totals of those
before it, so the instants of one key are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.sources.scratch import ScratchTables

FAR_FUTURE = "9999-12-31 23:59:59"
#: How long a slice of time is.
SLICE = "month"
#: The most intervals of one key that a single task runs through.
MANY = 100_000


def _events_so_far(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, t, started, ended)``: starts up to each instant of a key, and ends before it."""
    points = (intervals.select(*keys, F.inline(F.array(
        F.struct(F.col("_s").alias("t"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("_e").alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e")))))
        .groupBy(*keys, "t").agg(F.sum("s").alias("s"), F.sum("e").alias("e")).withColumn("slice", F.date_trunc(SLICE, "t")))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy(*keys, "slice").agg(F.sum("s").alias("s"), F.sum("e").alias("e")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("slice").alias("_slice"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}0") for c in ("s", "e")])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("slice") == F.col("_slice")]
    within = Window.partitionBy(*keys, "slice").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (points.withColumns({"_s1": F.sum("s").over(within), "_e1": F.sum("e").over(within) - F.col("e")})
            .join(carried, same).select(*keys, "t", (F.col("_s0") + F.col("_s1")).alias("started"),
                                        (F.col("_e0") + F.col("_e1")).alias("ended")))


def _by_slice(base: DataFrame, keys: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """``(ids, n)`` for each interval, with the instants of a key spread over many tasks."""
    so_far = _events_so_far(base, keys)

    def counted(count: str) -> DataFrame:
        return so_far.select(*[F.col(k).alias(f"{count}_{k}") for k in keys], F.col("t").alias(f"{count}_t"), count)

    def meet(instant: str, count: str) -> list:
        return [F.col(k).eqNullSafe(F.col(f"{count}_{k}")) for k in keys] + [F.col(instant) == F.col(f"{count}_t")]

    return (base.join(counted("started"), meet("_e", "started")).join(counted("ended"), meet("_s", "ended"))
            .select(*ids, (F.col("started") - F.col("ended") - 1).alias("n")))


def _by_key(base: DataFrame, keys: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """``(ids, n)`` for each start and end, which add up to the overlaps of the interval."""
    # Starts come first within an instant: an end counts the starts up to it, a start the ends before it.
    events = base.repartition(*keys).select(*dict.fromkeys([*keys, *ids]), F.inline(F.array(
        F.struct(F.col("_s").alias("t"), F.lit(0).alias("is_end")), F.struct(F.col("_e").alias("t"), F.lit(1).alias("is_end")))))
    so_far = Window.partitionBy(*keys).orderBy("t", "is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = F.sum("is_end").over(so_far)
    started = F.count(F.lit(1)).over(so_far) - ended
    return events.select(*ids, F.when(F.col("is_end") == 1, started - 1).otherwise(-ended).alias("n"))


def overlap_counts(intervals: DataFrame, keys: Sequence[str], start: str, end: str, iid: str | Sequence[str],
                   many: int = MANY) -> DataFrame:
    """``(iid, overlaps)``: how many other intervals of the same key overlap each one.

    An interval that ends before it starts holds no instant: it overlaps nothing and is left out.
    ``iid`` may be several columns; the overlaps of intervals that share them are added up.
    """
    ids = [iid] if isinstance(iid, str) else list(iid)
    far = F.lit(FAR_FUTURE).cast("timestamp_ntz")
    base = intervals.select(*dict.fromkeys([*keys, *ids]), F.col(start).alias("_s"), F.coalesce(F.col(end), far).alias("_e")).where("_s <= _e")
    large = ScratchTables(base.sparkSession, "intervals").save(
        base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > many).select(*[F.col(k).alias(f"_{k}") for k in keys]))
    if large.isEmpty():
        counted = _by_key(base, keys, ids)
    else:
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        counted = _by_key(base.join(large, same, "left_anti"), keys, ids).unionByName(
            _by_slice(base.join(large, same, "left_semi"), keys, ids))
    return counted.groupBy(*ids).agg(F.sum("n").alias("overlaps"))
