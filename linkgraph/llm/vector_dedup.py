"""Near-duplicate vectors by lattice hashing.

Random projections send each vector to points in eight dimensions, which are
decoded to the nearest point of the E8 lattice; two or more such points name a
cell.  A vector is listed in its own cell and in the nearest neighbouring cells,
in several tables with projections of their own.  Vectors that share a cell are
compared by cosine.  A larger table gets more points to a cell, so that unrelated
vectors do not meet more often, and more tables, so that close ones still do.

Vectors linked in this way form groups, and every link lies inside a group.  A
second pass over the groups compares all their vectors with each other, which
counts each link once and finds those that no cell brought together.  Both passes
work on tiles of bounded size, so neither a crowded cell nor a large group has to
fit in one task.  Equal vectors are merged first and counted by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.components import component_labels
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.shipping import ship_package

LEAST_COSINE = 0.95
#: More tables or probes find more pairs; a larger scale makes cells smaller.
TABLES, PROBES, SCALE = 8, 4, 0.7
#: Up to so many vectors two points name a cell; each further one serves for so many times more.
FEW_VECTORS, GROWTH = 20_000, 700
#: Most vectors on one side of a tile, and about how many rows one call of the comparison gets.
TILE, BUNDLE = 1024, 8192

#: The 240 shortest vectors of E8: the steps from a lattice point to its nearest neighbours.
STEPS = np.array(
    [[sign[(i, j).index(d)] if d in (i, j) else 0 for d in range(8)]
     for i, j in combinations(range(8), 2) for sign in product((1, -1), repeat=2)]
    + [half for half in product((0.5, -0.5), repeat=8) if np.prod(half) > 0])


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row: whole or half-odd coordinates with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole)**2).sum(axis=1) <= ((points - half)**2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def points_per_cell(vectors: int) -> int:
    """How many lattice points name a cell in a table of so many vectors."""
    return 2 + max(0, math.ceil(math.log(max(vectors, 1) / FEW_VECTORS, GROWTH)))


def cells(units: np.ndarray, blocks: int = 2, seed: int = 0) -> np.ndarray:
    """Hashes of the cells in which each row is listed: its own and its neighbours, in every table.

    ``blocks`` lattice points name a cell.  Each one beyond two comes with half as
    many tables again: two vectors with a cosine of 0.955 then share a cell in at
    least 98 % of all cases for up to four.
    """
    listed = []
    for table in range(round(TABLES * 1.5**(blocks - 2))):
        rng = np.random.default_rng([seed, table, units.shape[1]])
        factors = rng.integers(1, 2**62, 8 * blocks) * 2 + 1
        points = (units @ rng.normal(0, SCALE, (units.shape[1], 8 * blocks))).reshape(-1, 8)
        home = nearest_e8(points)
        near = np.argpartition(-((points - home) @ STEPS.T), PROBES, axis=1)[:, :PROBES]
        own = ((home.reshape(-1, 8 * blocks) * 2).astype(np.int64) * factors).sum(axis=1) + rng.integers(2**62)
        steps = (STEPS[near].reshape(-1, blocks, PROBES, 8) * 2).astype(np.int64)
        moved = [(steps[:, at] * factors[8 * at:8 * at + 8]).sum(axis=2) + own[:, None] for at in range(blocks)]
        listed += [own[:, None], *moved]
    return np.hstack(listed)


def _bounded(name: str) -> Column:
    """Whether a vector can have a cosine: no NULL or non-finite component, and not all zero."""
    x = F.col(name).cast("array<double>")
    return F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(x, lambda v: v != 0), F.lit(False))


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it can reach."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] < 0:
            first[start], edge = start, [start]
            while edge:
                fresh = np.flatnonzero(linked[edge.pop()] & (first < 0))
                first[fresh] = start
                edge.extend(fresh.tolist())
    return first


def links_in_groups(members: DataFrame, vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``(id, near, links)``: results of comparing all vectors that share a group.

    ``members`` has ``(group, id)`` and ``vectors`` ``(id, vector, weight)``.
    A row comes from one tile of one group: ``links`` is the weight of the vectors
    that ``id`` is linked with there, ``near`` one of those that it can reach.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sides = F.ceil(F.col("n") / TILE).cast("int")
    tiled = (members.join(sizes, "group").withColumn("side", F.pmod(F.xxhash64("id"), sides).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
             .select("group", "id", "side", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b")))
    bundles = sizes.agg(F.sum(F.col("n") * sides)).first()[0] or 0
    rows = tiled.join(vectors, "id").withColumn(
        "bundle", F.pmod(F.xxhash64("group", "a", "b"), F.lit(bundles // BUNDLE + 1)))

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("a", "ascending"), ("b", "ascending"), ("id", "ascending")])
        group, a, b, side, ids, weight = (table[c].to_numpy() for c in ("group", "a", "b", "side", "id", "weight"))
        lengths = pa.compute.list_value_length(table["vector"]).to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(lengths)
        cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        near, links = ids.copy(), np.zeros(len(ids), dtype=np.int64)
        for low, high in zip([0, *cuts], [*cuts, len(ids)]):
            if high - low < 2 or len(set(lengths[low:high])) > 1:  # only a hash collision joins vectors of unlike length
                continue
            units = unit_rows(values[ends[low] - lengths[low]:ends[high - 1]].reshape(high - low, -1))
            linked = units @ units.T >= least_cosine
            if a[low] == b[low]:
                np.fill_diagonal(linked, False)
            else:
                linked &= side[low:high, None] != side[None, low:high]
            near[low:high] = ids[low + _local_groups(linked)]
            links[low:high] = linked @ weight[low:high]
        keep = links > 0
        return pa.table({"id": ids[keep], "near": near[keep], "links": links[keep]})

    return rows.groupBy("bundle").applyInArrow(compared, "id long, near long, links long")


def vector_groups(df: DataFrame, id: str = "vec_id", vector: str = "embedding",
                  least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row of ``df``.

    ``n_links`` counts the other rows found with a cosine of ``least_cosine`` or
    more, ``component_id`` is the smallest ``id`` reachable over such links, and
    ``kept`` marks the row that bears it.  Vectors that are NULL or zero or hold
    a NULL or non-finite component link with nothing; neither do vectors of
    unlike length.
    """
    spark = df.sparkSession
    ship_package(spark)
    scratch = ScratchTables(spark, "vectors")
    rows = df.select(F.col(id).alias("_id"), F.col(vector).alias("vector"), _bounded(vector).alias("_valid"))
    classes = scratch.save(rows.where("_valid").groupBy("vector").agg(
        F.min("_id").alias("first"), F.count(F.lit(1)).alias("weight")).withColumn("id", F.monotonically_increasing_id()))

    blocks = points_per_cell(classes.count())

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            lengths = pa.compute.list_value_length(vectors).to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                found = np.sort(cells(unit_rows(vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)), blocks))
                once = np.diff(found, axis=1, prepend=found[:, :1] - 1) != 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[once]), pa.array(np.repeat(ids[own], once.sum(axis=1)))], names=["group", "id"])

    vectors = classes.select("id", "vector", "weight")
    in_cells = scratch.save(classes.select("id", "vector").mapInArrow(listed, "group long, id long"))
    close = links_in_groups(in_cells, vectors, least_cosine)
    groups = scratch.save(component_labels(close.select(F.col("id").alias("a"), F.col("near").alias("b"))))
    links = (links_in_groups(groups.select(F.col("component").alias("group"), "id"), vectors, least_cosine)
             .groupBy("id").agg(F.sum("links").alias("links")))
    named = classes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    results = named.join(smallest, "component").join(links, "id", "left").select(
        F.col("vector").alias("_vector"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    component = F.when(F.col("_valid"), F.col("component_id")).otherwise(F.col("_id"))
    return (rows.join(results, F.col("_valid") & (rows["vector"] == results["_vector"]), "left")
            .select(F.col("_id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.col("_id").eqNullSafe(component).alias("kept")))
