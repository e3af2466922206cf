"""Entity resolution: latest versions, rule-based matching and registry merges.

All joins here are equi-joins.  A rule that ORs several key sets is run as one
join per key set followed by a union, because an OR of equalities plans as a
nested-loop join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, every row with the greatest ``order_col``.

    Ties all stay, a key whose values are all NULL keeps all its rows, and
    rows with a NULL key are dropped.  The maximum is a partial aggregate
    joined back with a null-safe equality, so a key holding a large share of
    the rows is split by adaptive skew handling instead of landing, whole, in
    one window task.
    """
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    latest = keyed.groupBy(*keys).agg(F.max(order_col).alias("_latest"))
    cond = [keyed[k] == latest[k] for k in keys] + [keyed[order_col].eqNullSafe(latest["_latest"])]
    return keyed.join(latest, cond, "inner").select(keyed["*"])


@dataclass(frozen=True)
class MatchRule:
    """Pairs rows whose ``left`` columns equal the ``right`` columns.

    ``right_filter`` (SQL text) restricts which right rows may match;
    ``lower`` compares lower-cased values; ``skip_blank`` leaves out rows
    whose keys are NULL or ``''`` (NULL never matches in any case).
    """

    name: str
    left: tuple[str, ...]
    right: tuple[str, ...]
    right_filter: str | None = None
    lower: bool = False
    skip_blank: bool = False


def _key(df: DataFrame, col: str, lower: bool) -> Column:
    return F.lower(df[col]) if lower else df[col]


def match_pairs(left: DataFrame, right: DataFrame, rule: MatchRule) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` under one rule.

    The two frames must have disjoint column names.  Missing keys are
    filtered before the join, so a placeholder shared by many rows is never
    paired with itself.
    """
    r = right if rule.right_filter is None else right.filter(rule.right_filter)
    lf, rf = left, r
    for c in rule.left:
        lf = lf.filter(F.col(c).isNotNull() & (F.col(c) != "") if rule.skip_blank else F.col(c).isNotNull())
    for c in rule.right:
        rf = rf.filter(F.col(c).isNotNull() & (F.col(c) != "") if rule.skip_blank else F.col(c).isNotNull())
    cond = [_key(lf, a, rule.lower) == _key(rf, b, rule.lower) for a, b in zip(rule.left, rule.right)]
    return lf.join(rf, cond, "inner")


@dataclass(frozen=True)
class MergeSpec:
    """How two registries merge into one table of pairs and leftovers."""

    left_key: str
    right_key: str
    rules: tuple[MatchRule, ...]
    reason_col: str = "motivo_juncao"
    left_cols: tuple[str, ...] = field(default=())
    right_cols: tuple[str, ...] = field(default=())


def merge_registries(left: DataFrame, right: DataFrame, spec: MergeSpec,
                     materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Full merge of two registries by ordered match rules.

    Output: one row per matched pair (reason = the rule name), plus every left
    row whose ``left_key`` is in no pair and every right row whose
    ``right_key`` is in no pair, with the other side and the reason NULL.
    There is no transitive clustering: a row matching two rows gives two rows.
    Both sides should carry ``_rid`` (source-row keys); the output's ``_rid``
    joins them.  The pairs feed three branches (the union and both leftover
    anti-joins); pass ``materialize`` (for example a checkpoint) to compute
    them once.
    """
    lcols = list(spec.left_cols) or [c for c in left.columns if c != "_rid"]
    rcols = list(spec.right_cols) or [c for c in right.columns if c != "_rid"]
    l2 = left.withColumnRenamed("_rid", "_rid_l")
    r2 = right.withColumnRenamed("_rid", "_rid_r")
    out_cols = lcols + rcols

    pairs = reduce(
        DataFrame.unionByName,
        [
            match_pairs(l2, r2, rule).select(
                *out_cols, "_rid_l", "_rid_r", F.lit(rule.name).alias(spec.reason_col))
            for rule in spec.rules
        ],
    )
    if materialize is not None:
        pairs = materialize(pairs)
    matched_left = pairs.select(F.col(spec.left_key).alias("_k")).where("_k IS NOT NULL").distinct()
    matched_right = pairs.select(F.col(spec.right_key).alias("_k")).where("_k IS NOT NULL").distinct()
    left_only = (
        l2.join(matched_left, l2[spec.left_key] == matched_left["_k"], "left_anti")
        .select(*lcols, "_rid_l", F.lit(None).cast("string").alias(spec.reason_col))
    )
    right_only = (
        r2.join(matched_right, r2[spec.right_key] == matched_right["_k"], "left_anti")
        .select(*rcols, "_rid_r", F.lit(None).cast("string").alias(spec.reason_col))
    )
    merged = pairs.unionByName(left_only, allowMissingColumns=True).unionByName(
        right_only, allowMissingColumns=True)
    return merged.select(
        *out_cols, spec.reason_col,
        F.concat_ws("/", F.coalesce("_rid_l", F.lit("")), F.coalesce("_rid_r", F.lit(""))).alias("_rid"),
    )


def flag_listed(df: DataFrame, listing: DataFrame, key: str, list_key: str, flag: str = "sensivel") -> DataFrame:
    """Add ``flag`` = 1 where ``key`` appears in ``listing[list_key]``, else 0.

    The listing is reduced to distinct keys first, so repeated entries never
    multiply rows.
    """
    keys = listing.select(F.col(list_key).alias("_listed")).where("_listed IS NOT NULL").distinct()
    return (
        df.join(keys, df[key] == keys["_listed"], "left")
        .withColumn(flag, F.when(F.col("_listed").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .drop("_listed")
    )


def link_records(
    left: DataFrame, right: DataFrame, rules: Sequence[MatchRule], left_id: str, right_id: str
) -> DataFrame:
    """Distinct ``(left_id, right_id)`` pairs that satisfy any rule.

    Rules have no priority or score.  Each runs as its own narrow equi-join
    (only the key and ID columns cross the shuffle), then the results are
    unioned and deduplicated.
    """
    parts = []
    for rule in rules:
        lsel = left.select(F.col(left_id).alias("_lid"), *[F.col(c) for c in set(rule.left)])
        rsel = right.select(F.col(right_id).alias("_rid2"), *[F.col(c) for c in set(rule.right)])
        parts.append(match_pairs(lsel, rsel, rule).select("_lid", "_rid2"))
    return (
        reduce(DataFrame.unionByName, parts).distinct()
        .withColumnRenamed("_lid", left_id).withColumnRenamed("_rid2", right_id)
    )
