"""Mixing sources to target weights in blocks of words.

The words of each source, its documents in a scrambled order, are laid end to end
and cut into blocks of fixed length.  The mix is a row of slots, a block each.
Every source holds as many slots as its target needs, and the slots are dealt to
output shards at random: the sources' counts in a shard are multinomial draws,
conditioned on each source's total so that the mix meets its targets.  A source's
slots run through its blocks in a pseudorandom permutation, a new one for each
pass.  Documents and slots meet in a join on the block's number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.text import WORD
from linkgraph.operators.joins import bounded_broadcast
from linkgraph.sources.scratch import ScratchTables

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 1024
_ROUNDS = 24
#: Slots that one row stands for until they have been spread over the tasks.
_SLOTS_A_ROW = 4096


def permuted_index(index: Column, size: Column, *key: Column, inverse: bool = False) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, sends ``index``.

    In each round a keyed constant pairs every position with another one, and a
    keyed coin for the pair says whether they swap.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        coin = F.xxhash64(*key, turn, F.greatest(at, partner)).bitwiseAND(1)
        return F.when(coin == 1, partner).otherwise(at)

    turns = range(_ROUNDS)
    return F.aggregate(F.array(*map(F.lit, reversed(turns) if inverse else turns)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_no, source_size, target)`` for each source in ``sizes`` (``source``, ``size``).

    Sources in code point order, NULL last, take the ``weights`` in turn and share
    the words of all by weight.  A target stops at ``max_repeats`` times its
    source's size; what lies above is shared among the others by weight.  This
    orders all sources in one task; it expects them to be far fewer than documents.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    # If the sources that reach their limits first have all reached them, the others get so much for each unit of weight.
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target"))


def slot_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                seed: int = 0) -> DataFrame:
    """``(shard, position, source_no, pass, block, words)``: the block in each slot of the mix.

    ``words`` is how many of the block's first words are taken: all of them, but
    for the slot in which a source meets its target.
    """
    source, last_pass = F.col("source_no"), F.col("_passes")
    short = F.lit(block_words) * F.col("blocks") - F.col("source_size")  # missing words of the last block
    plan = (
        # NULL for a source without words, which then gets no slots
        targets.withColumn("source_size", F.nullif("source_size", F.lit(0))).withColumn("_take", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("_passes", F.expr("_take div source_size"))
        .withColumn("_rest", F.expr("_take % source_size"))
        .withColumn("_last_at", permuted_index(F.col("blocks") - 1, F.col("blocks"), F.lit(seed), source, last_pass,
                                               inverse=True))
        .withColumn("_slots", last_pass * F.col("blocks") + F.ceil(
            (F.col("_rest") + F.when(F.col("_rest") > F.col("_last_at") * block_words, short).otherwise(0)) / block_words))
        .where("_slots > 0")
        .withColumn("_before", F.sum("_slots").over(Window.orderBy("source_no")) - F.col("_slots"))
        .withColumn("_all", F.sum("_slots").over(Window.partitionBy())))
    slots = (
        plan.withColumn("_row", F.explode(F.sequence(F.lit(0), F.expr(f"(_slots - 1) div {_SLOTS_A_ROW}"))))
        .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "_row")
        .withColumn("_slot", F.explode(F.sequence(
            F.col("_row") * _SLOTS_A_ROW, F.least((F.col("_row") + 1) * _SLOTS_A_ROW, F.col("_slots")) - 1)))
        .withColumn("pass", F.expr("_slot div blocks")).withColumn("_turn", F.expr("_slot % blocks"))
        .withColumn("block", permuted_index(F.col("_turn"), F.col("blocks"), F.lit(seed), source, F.col("pass")))
        .withColumn("_place", permuted_index(F.col("_before") + F.col("_slot"), F.col("_all"), F.lit(seed), F.lit(-1))))
    length = block_words - F.when(F.col("block") == F.col("blocks") - 1, short).otherwise(0)
    earlier = F.col("_turn") * block_words - F.when(F.col("_last_at") < F.col("_turn"), short).otherwise(0)
    return slots.select(
        F.expr(f"_place div {shard_blocks}").alias("shard"), (F.col("_place") % shard_blocks).alias("position"),
        "source_no", "pass", "block",
        F.when(F.col("pass") < last_pass, length).otherwise(F.least(length, F.col("_rest") - earlier)).alias("words"))


def _drawn_pieces(sizes: DataFrame, targets: DataFrame, scratch: ScratchTables, block_words: int, seed: int) -> DataFrame:
    """``(_row, shard, position, pass, start, words)``: the run of words that each slot takes of each document in its block.

    ``sizes`` has ``(_row, _id, source, size)``, one row for each document.
    """
    # Where each document starts in its source: sums over about sqrt(n) groups of about sqrt(n) documents.
    groups = math.isqrt(sizes.count()) + 1
    placed = (sizes.where("size > 0").join(bounded_broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).drop("source")
              .withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(groups))))
    group_start = Window.partitionBy("source_no").orderBy("_group")
    starts = (placed.groupBy("source_no", "_group").agg(F.sum("size").alias("_words"))
              .withColumn("_start", F.sum("_words").over(group_start) - F.col("_words")).drop("_words"))
    in_group = Window.partitionBy("source_no", "_group").orderBy("_id", "size", "_row")
    spans = (placed.withColumn("_in", F.sum("size").over(in_group) - F.col("size"))
             .join(starts, ["source_no", "_group"])
             .select("_row", "source_no", (F.col("_start") + F.col("_in")).alias("_from"), "size"))

    in_blocks = (spans
                 .withColumn("block", F.explode(F.sequence(F.expr(f"_from div {block_words}"),
                                                           F.expr(f"(_from + size - 1) div {block_words}"))))
                 .withColumn("_a", F.greatest(F.col("_from") - F.col("block") * block_words, F.lit(0)))
                 .withColumn("_b", F.least(F.col("_from") + F.col("size") - F.col("block") * block_words, F.lit(block_words)))
                 .withColumn("start", F.col("block") * block_words + F.col("_a") - F.col("_from")))
    slots = scratch.save(slot_blocks(targets, block_words, seed=seed))  # written, so that the join knows its size
    return (in_blocks.join(slots.withColumnRenamed("words", "_taken"), ["source_no", "block"])
            .select("_row", "shard", "position", "pass", "start", (F.least("_b", "_taken") - F.col("_a")).alias("words")).where("words > 0"))


def _sizes(df: DataFrame, row: Column, id: str, text: str, source: str) -> DataFrame:
    return df.select(row.alias("_row"), F.col(id).alias("_id"), F.col(source).alias("source"),
                     F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                  seed: int = 0) -> DataFrame:
    """``(id, size, source_size, target, taken)``: the words that the mix takes of each row of ``df``.

    ``size`` counts the words of the text (0 if NULL or blank), ``taken`` those
    that the mix's blocks hold, repeats included: never more than ``max_repeats``
    times ``size``.  A NULL source is a source of its own.  The result depends only on
    the rows and the parameters, not on how they are partitioned.
    """
    scratch = ScratchTables(df.sparkSession, "mixing")
    sizes = scratch.save(_sizes(df, F.monotonically_increasing_id(), id, text, source))
    targets = scratch.save(source_targets(sizes, weights, max_repeats))
    taken = _drawn_pieces(sizes, targets, scratch, block_words, seed).groupBy("_row").agg(F.sum("words").alias("taken"))
    named = sizes.join(bounded_broadcast(targets), sizes["source"].eqNullSafe(targets["source"]))
    return named.join(taken, "_row", "left").select(
        F.col("_id").alias(id), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _words_of(text: Column, start: str, words: str, size: str) -> Column:
    """A run of a text's words with the white space before each; the text as it is if the run holds them all."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    run = F.array_join(F.slice(pieces, (F.col(start) + 1).cast("int"), F.col(words).cast("int")), "")
    return F.when(F.col(words) == F.col(size), text).otherwise(run)


def _numbered(df: DataFrame, scratch: ScratchTables, id: str, text: str, source: str, weights: tuple[int, ...], max_repeats: int,
              block_words: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(_doc, _row)``: the rows of ``df`` with a number for each; their sizes; and the pieces drawn of them."""
    rows = scratch.save(df.select(F.struct(*df.columns).alias("_doc"), F.monotonically_increasing_id().alias("_row")))
    sizes = scratch.save(_sizes(rows.select("_row", *[F.col("_doc")[c].alias(c) for c in {id, text, source}]), F.col("_row"), id, text, source))
    targets = scratch.save(source_targets(sizes, weights, max_repeats))
    return rows, sizes, _drawn_pieces(sizes, targets, scratch, block_words, seed)


def mixed_blocks(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                 seed: int = 0) -> DataFrame:
    """``(shard, position, id, start, words, text)``: the mix itself, as the pieces of documents in each block.

    A block is named by its output shard and its position there.  ``start`` counts
    the document's words before the piece; pieces of one block that share an ``id``
    follow each other by it.
    """
    rows, sizes, pieces = _numbered(df, ScratchTables(df.sparkSession, "mix"), id, text, source, weights, max_repeats, block_words, seed)
    texts = rows.select("_row", F.col("_doc")[id].alias("_id"), F.col("_doc")[text].alias("_text"))
    return (pieces.join(sizes.select("_row", "size"), "_row").join(texts, "_row").select(
        "shard", "position", F.col("_id").alias(id), "start", "words", _words_of(F.col("_text"), "start", "words", "size").alias(text)))


def mixed_documents(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                    weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                    seed: int = 0) -> DataFrame:
    """The mix as documents, with the columns of ``df``.

    A source's blocks are drawn in passes.  A pass that takes all of them gives each
    document whole; of the last one each run of neighbouring blocks drawn gives a
    row with the part of the document that lies there.  So each source meets its
    target to within a word.  Rows without words cost nothing and stay.
    """
    rows, sizes, pieces = _numbered(df, ScratchTables(df.sparkSession, "mix"), id, text, source, weights, max_repeats, block_words, seed)
    in_pass = Window.partitionBy("_row", "pass").orderBy("start")
    runs = (pieces.withColumn("_new", (F.col("start") != F.coalesce(F.lag(F.col("start") + F.col("words")).over(in_pass), F.lit(-1))).cast("int"))
            .withColumn("_run", F.sum("_new").over(in_pass))
            .groupBy("_row", "pass", "_run").agg(F.min("start").alias("_start"), F.sum("words").alias("_words")))
    wanted = (runs.join(sizes.select("_row", F.col("size").alias("_size")), "_row").select("_row", "_start", "_words", "_size")
              .unionByName(sizes.where("size = 0").select("_row", *[F.lit(0).cast("long").alias(c) for c in ("_start", "_words", "_size")])))
    shown = _words_of(F.col("_doc")[text], "_start", "_words", "_size")
    return rows.join(wanted, "_row").select(*[(shown if c == text else F.col("_doc")[c]).alias(c) for c in df.columns])
