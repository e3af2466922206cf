"""Exact duplicates by sorting whole texts.

Rows are dealt to ranges of the normalised text at splitters that Spark samples,
each range is sorted (spilling to disk when it must), and equal texts, now next
to each other, are compared in full with their neighbours.  Splitters are the
texts' first characters and, for texts that start alike, a hash of the whole, so
that the sample stays small however long the texts are.

A text that fills much of a range by itself is cut into pieces by a hash of the
identifier, so its copies spread over many ranges.  Where one row is repeated that
often, a number for each repeat takes part in the hash.  One row per such text, from
an aggregate that combines copies before they are shuffled, then names the copy
to keep over all pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.text import ascii_lower
from linkgraph.sources.scratch import ScratchTables

#: Pieces into which a very frequent text is cut.
PIECES = 1024
#: Characters of a text that a splitter holds.
SPLITTER_CHARS = 32


def mark_exact_duplicates(df: DataFrame, text: str = "text", id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """``df`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` added.

    Texts are equal when identical after lower-casing A-Z; NULL counts as an
    empty text.  Of equal texts the row with the ``keep`` ("smallest" or
    "largest") non-NULL ``id`` is kept.  If that row itself is repeated, one of
    its copies is kept.  Input columns with the names of added ones are
    replaced.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    norm = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # At most 4 x ranges texts can be this frequent.
    often = max(df.count() // (4 * ranges), 1)
    hot = [r["h"] for r in df.groupBy(F.xxhash64(norm).alias("h")).count().where(F.col("count") > often).collect()]
    number = F.lit(0)
    if hot and not (df.where(F.xxhash64(norm).isin(hot)).groupBy(F.xxhash64(norm), id).count()
                    .where(F.col("count") > often).isEmpty()):
        # One identifier cannot tell so many rows apart; the written table gives each a number that stays.
        df = ScratchTables(spark, "repeats").save(df.withColumn("_number", F.monotonically_increasing_id()))
        number = F.col("_number")
    ranged = {"_start": F.left(norm, F.lit(SPLITTER_CHARS)), "_hash": F.xxhash64(norm)}
    if hot:
        ranged["_piece"] = F.when(F.xxhash64(norm).isin(hot), F.pmod(F.xxhash64(id, number), F.lit(PIECES)))

    largest = keep == "largest"
    pick, first = (F.max, F.desc_nulls_last) if largest else (F.min, F.asc_nulls_last)
    same = Window.partitionBy(*ranged, "_norm").orderBy(first(id), number.desc() if largest else number.asc())
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (
        df.withColumns({"_norm": norm} | ranged).repartitionByRange(*ranged)
        .withColumns({"_first": F.first(id).over(whole), "_n": F.count(F.lit(1)).over(whole),
                      "_row": F.row_number().over(same)})
        .withColumn("text_sha256", F.sha2("_norm", 256)).drop("_norm"))
    if hot:
        row = F.struct(F.col(id).alias("id"), number.alias("number"))
        best = F.coalesce(pick(F.when(F.col(id).isNotNull(), row)), pick(row))
        over_pieces = (df.where(F.xxhash64(norm).isin(hot)).groupBy(norm.alias("_norm"))
                       .agg(best.alias("_b"), F.count(F.lit(1)).alias("_total"))
                       .select(F.sha2("_norm", 256).alias("text_sha256"), F.col("_b.id").alias("_best"),
                               F.col("_b.number").alias("_best_number"), "_total"))
        marked = marked.join(F.broadcast(over_pieces), "text_sha256", "left")
    else:
        marked = marked.withColumns({"_best": F.lit(None), "_best_number": number, "_total": F.lit(None)})
    in_pieces = F.col("_total").isNotNull()
    keep_id = F.when(in_pieces, F.col("_best")).otherwise(F.col("_first"))
    return (marked.withColumns({
        "keep_id": keep_id,
        "group_size": F.coalesce("_total", "_n"),
        "kept": (F.col("_row") == 1) & F.col(id).eqNullSafe(keep_id) & (~in_pieces | (number == F.col("_best_number")))})
        .drop("_start", "_hash", "_piece", "_first", "_n", "_row", "_best", "_best_number", "_total", "_number"))
