"""Name normalisation, character grams and set-similarity candidate search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import fold_upper


def normal_name(column: Column) -> Column:
    """Accents folded, upper-cased, whitespace runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(fold_upper(column), r"\s+", " "))


def first_name(column: Column) -> Column:
    return F.split(normal_name(column), " ").getItem(0)


def name_grams(normal: Column, n: int = 3) -> Column:
    """Distinct ``n``-character substrings of the name padded with one space at each end."""
    padded = F.concat(F.lit(" "), normal, F.lit(" "))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1))),
        lambda i: F.substring(padded, i, n)))


def jaccard_candidates(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(lkey, rkey, similarity)`` with equal ``block`` and gram-set Jaccard >= ``threshold``.

    ``left`` has ``lkey``, ``block``, ``grams``; ``right`` has ``rkey``, ``block``,
    ``grams``.  Prefix filtering keeps this exact without comparing every pair
    of a block: grams are ordered globally from rarest to most common, and two
    sets with Jaccard >= t must share a gram among the first
    ``|x| - ceil(t |x|) + 1`` of each, so only sets sharing such a prefix gram
    (in the same block) are compared.  Common grams, which would create huge
    candidate lists, sort last and rarely enter a prefix.
    """
    grams = (left.select(F.explode("grams").alias("g"))
             .unionByName(right.select(F.explode("grams").alias("g"))))
    freq = grams.groupBy("g").agg(F.count(F.lit(1)).alias("f"))

    def prefixes(df: DataFrame, key: str) -> DataFrame:
        ex = df.select(key, "block", F.size("grams").alias("n"), F.explode("grams").alias("g"))
        ranked = ex.join(freq, "g").groupBy(key, "block", "n").agg(
            F.array_sort(F.collect_list(F.struct("f", "g"))).alias("ordered"))
        keep = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)) + 1
        return ranked.select(key, "block", F.explode(F.slice("ordered", F.lit(1), keep.cast("int"))).alias("p")) \
            .select(key, "block", F.col("p.g").alias("g"))

    cand = (prefixes(left, "lkey").join(prefixes(right, "rkey"), ["block", "g"])
            .select("lkey", "rkey", "block").distinct())
    lg = left.select("lkey", "block", F.col("grams").alias("lg"))
    rg = right.select("rkey", "block", F.col("grams").alias("rg"))
    scored = cand.join(lg, ["lkey", "block"]).join(rg, ["rkey", "block"]).select(
        "lkey", "rkey",
        (F.size(F.array_intersect("lg", "rg")) / F.size(F.array_union("lg", "rg"))).alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(threshold) - F.lit(1e-12)).groupBy("lkey", "rkey").agg(
        F.max("similarity").alias("similarity"))
