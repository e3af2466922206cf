"""Connected components by contraction.

Every round each node hooks onto its first neighbour in a scrambled order,
hooks are followed four steps up, and the edges are rewritten between the nodes
reached.  Edges that fall inside one node disappear.  Because the order has
nothing to do with the numbering, about two thirds of the edges of even a long
path go each round, so the rounds grow with the logarithm of the number of
nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.sources.scratch import ScratchTables


def _place(node: str) -> Column:
    """A node with its position in the scrambled order in front."""
    return F.struct(F.xxhash64(node).alias("at"), F.col(node).alias("id"))


def _follow(hooks: DataFrame) -> DataFrame:
    """Replace each node's target by the target's own target."""
    further = hooks.select(F.col("up").alias("_at"), F.col("id").alias("_from"))
    beyond = hooks.select(F.col("id").alias("_at"), F.col("up").alias("_to"))
    return (further.join(beyond, "_at", "left")
            .select(F.col("_from").alias("id"), F.coalesce("_to", "_at").alias("up")))


def component_labels(edges: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """``(id, component)`` for every node on an edge: the smallest ID that it can reach.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops do not matter, and edges with a NULL end are ignored.
    Nodes without an edge are not returned.  The loop runs until no edge is
    left.  ``rounds``, if given, receives the number of edges left after each.
    """
    scratch = ScratchTables(edges.sparkSession, "components")
    left = scratch.save(edges.select("a", "b").where("a <> b")
                        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    levels: list[DataFrame] = []
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = ends.groupBy(F.col("a").alias("id")).agg(F.min(_place("b")).alias("near")).select(
            "id", F.least(_place("id"), "near")["id"].alias("up"))
        level = scratch.save(_follow(_follow(scratch.save(hooks))))
        up_a = level.select(F.col("id").alias("a"), F.col("up").alias("_a"))
        up_b = level.select(F.col("id").alias("b"), F.col("up").alias("_b"))
        fewer = scratch.save(
            left.join(up_a, "a").join(up_b, "b").where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
        scratch.release(left)
        left = fewer
        levels.append(level)
        if rounds is not None:
            rounds.append(left.count())
    if not levels:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    tops = levels[-1].select("id", F.col("up").alias("top"))
    for level in reversed(levels[:-1]):
        above = tops.select(F.col("id").alias("up"), "top")
        tops = scratch.save(level.join(above, "up", "left").select("id", F.coalesce("top", "up").alias("top")))
    smallest = tops.groupBy("top").agg(F.min("id").alias("component"))
    return tops.join(smallest, "top").select("id", "component")


def update_components(labels: DataFrame, edges: DataFrame, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` after a change of edges, from the ``labels`` before it.

    All edge frames have columns ``a`` and ``b``; ``edges`` are those after the
    change, and read only where ``removed`` ones may have split a component.  Added
    edges connect whole components, so the contraction runs over one edge for each
    pair of components that meet; nodes seen for the first time count as components.
    Components that no change touches keep their labels.
    """
    scratch = ScratchTables(labels.sparkSession, "relabel")
    if removed is not None:
        ends = removed.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        broken = scratch.save(labels.join(ends, "id", "left_semi").select("component").distinct())
        apart = scratch.save(labels.join(broken, "component", "left_semi").select("id"))
        labels = scratch.save(labels.join(broken, "component", "left_anti").select("id", "component")
                              .unionByName(apart.select("id", F.col("id").alias("component"))))
        added = added.select("a", "b").unionByName(edges.select("a", "b").join(apart.withColumnRenamed("id", "a"), "a", "left_semi"))
    added = scratch.save(added.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"))
    fresh = (added.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(labels, "id", "left_anti")
             .select("id", F.col("id").alias("component")))
    everyone = scratch.save(labels.select("id", "component").unionByName(fresh))
    met = added
    for end in ("a", "b"):
        met = met.join(everyone.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")), end)
    merged = component_labels(met.select(F.col("_a").alias("a"), F.col("_b").alias("b"))).select(
        F.col("id").alias("component"), F.col("component").alias("_now"))
    return everyone.join(merged, "component", "left").select("id", F.coalesce("_now", "component").alias("component"))
