"""Candidate-parent inference: a band join on name and birth date, with a cap.

A child's candidate parents are the persons whose name equals the parent name
stated for the child and who were born ``min_years`` to ``max_years``
(calendar years, both ends inclusive) before the child.  A child with more
than ``limit`` candidate pairs keeps none: the rule is a count, not a top-k.

Common names make the direct self-join quadratic: every child of a frequent
mother name meets every woman of that name.  This operator never builds that
product.  It

1. counts the candidates born on each day of each name, with a partial aggregate,
2. runs through the days of each name with one window, whose partition holds at
   most a few rows per calendar day (bounded by the date range, not by the number
   of people), and reads from it each child's candidate count and the numbers of
   the first and last day on which its candidates were born,
3. applies the cap, which leaves each child with at most ``limit`` such days, and
4. joins those days to the candidates born on them.

The inferred edges are candidates: namesakes of the right age are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ADD = 0     # a candidate's band opens (counted when opening <= child date)
_ASK = 1     # a child's birth date asks for the open count
_DROP = 2    # a candidate's band closed strictly before the child date


def candidate_parents(
    children: DataFrame,
    parents: DataFrame,
    *,
    min_years: int = 13,
    max_years: int = 50,
    limit: int = 5,
) -> DataFrame:
    """Pairs ``(child_id, child_rid, parent_id, parent_rid)``.

    ``children`` has columns ``name`` (the stated parent name), ``born``,
    ``child_id`` (the ID the cap counts over, which several rows may share)
    and ``child_rid`` (unique per row).  ``parents`` has ``name``, ``born``,
    ``parent_id`` and ``parent_rid``.  Rows must already be filtered to
    plausible dates and non-blank names.
    """
    lo = F.make_ym_interval(F.lit(min_years), F.lit(0))
    hi = F.make_ym_interval(F.lit(max_years), F.lit(0))

    def event(at, delta, kind: int):
        return F.struct(at.alias("at"), delta.alias("delta"), F.lit(kind).alias("kind"))

    days = parents.groupBy("name", "born").agg(F.count(F.lit(1)).alias("n"))
    bands = days.select("name", "born", F.inline(F.array(
        event(F.col("born") + lo, F.col("n"), _ADD), event(F.col("born") + hi, -F.col("n"), _DROP))))
    asks = children.select("name", "born").distinct().select(
        "name", "born", F.col("born").alias("at"), F.lit(0).cast("long").alias("delta"), F.lit(_ASK).alias("kind"))

    # Bands open, and close, in the order of birth, so the open ones are always consecutive days of the name.
    running = Window.partitionBy("name").orderBy("at", "kind", "born").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    passed = bands.unionByName(asks).select(
        "name", "born", "kind", F.sum("delta").over(running).alias("n"),
        F.count_if(F.col("kind") == _ADD).over(running).alias("opened"),
        F.count_if(F.col("kind") == _DROP).over(running).alias("closed"))
    counts = passed.where((F.col("kind") == _ASK) & (F.col("n") > 0)).select("name", "born", "n", "opened", "closed")
    numbered = passed.where(F.col("kind") == _ADD).select("name", F.col("opened").alias("day"), F.col("born").alias("parent_born"))

    per_row = children.join(counts, ["name", "born"])
    kept_ids = per_row.groupBy("child_id").agg(F.sum("n").alias("total")).where(F.col("total") <= limit).select("child_id")
    survivors = per_row.where(F.col("n") <= limit).join(kept_ids, "child_id", "left_semi").select(
        "child_id", "child_rid", "name", F.explode(F.sequence(F.col("closed") + 1, F.col("opened"))).alias("day"))
    return (
        survivors.join(numbered, ["name", "day"])
        .join(parents.withColumnRenamed("born", "parent_born"), ["name", "parent_born"])
        .select("child_id", "child_rid", "parent_id", "parent_rid")
    )
