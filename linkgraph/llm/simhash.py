"""Near-duplicate documents by SimHash fingerprints.

Documents with few differing fingerprint bits are found through an inverted
index on byte positions.  If at most ``b`` bits differ, at least ``8 - b`` of
the eight bytes are equal.  For ``b`` up to 3 that is five bytes, and every
choice of five byte positions contains one of the 14 sets of four whose numbers
XOR to zero.  So the index lists each distinct fingerprint under those 14 sets
of four bytes; pairs that meet are tallied over all eight positions, those below
the guaranteed count are dropped, and the rest are verified bit by bit.

Equal fingerprints are merged before the index is built.  A family of near copies
of any size has a bounded number of distinct fingerprints, because an edit only
flips the bits whose votes were almost even, so no list grows with the family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkgraph.llm.text import WORD
from linkgraph.operators.components import component_labels
from linkgraph.sources.scratch import ScratchTables
from linkgraph.sources.shipping import ship_package

MOST_BITS = 3
INDEXED_POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
SEED = 42
_WORDS = re.compile(WORD.encode())
_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Shingles whose bits are counted at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, 0 if it has no word.

    Words are lower-cased in A-Z and shingles, repeats included, are hashed with
    XXH64.  A bit is set if it is set in more than half of the hashes.  A text
    shorter than a shingle counts as one shingle.
    """
    words = _WORDS.findall((text or "").encode().translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in
                           zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, id: str, text: str, shingle_words: int) -> DataFrame:
    """``(id, fp)``: each row's fingerprint as a signed 64-bit integer."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], names=["id", "fp"])

    ship_package(df.sparkSession)
    kind = df.schema[id].dataType.simpleString()
    return df.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(hashed, f"id {kind}, fp long")


def _byte(fp: str, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(255)


def close_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(a, b)`` with ``a < b``: all pairs of the distinct ``fp`` in ``prints`` that differ in few bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the index guarantees pairs of up to {MOST_BITS} differing bits")
    lists = F.array(*[
        F.struct(F.lit(n).alias("positions"),
                 reduce(lambda key, p: F.shiftleft(key, 8) + _byte("fp", p), where, F.lit(0).cast("long")).alias("bytes"))
        for n, where in enumerate(INDEXED_POSITIONS)])
    postings = prints.select("fp", F.explode(lists).alias("list")).select("fp", "list.*")
    pairs = (postings.withColumnRenamed("fp", "a").join(postings.withColumnRenamed("fp", "b"), ["positions", "bytes"])
             .where("a < b"))
    shared = sum(((_byte("a", p) == _byte("b", p)).cast("int") for p in range(8)), F.lit(0))
    return (pairs.where(shared >= 8 - most_bits)
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits).select("a", "b").distinct())


def simhash_groups(df: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                   most_bits: int = MOST_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)``, one row for each row of ``df``.

    ``component_id`` is the smallest ``id`` that can be reached over links of at
    most ``most_bits`` differing bits.  A NULL or empty text has fingerprint 0
    and is linked like any other.  Repeated rows give repeated results; NULL
    identifiers are never the smallest unless a group has no other.
    """
    spark = df.sparkSession
    scratch = ScratchTables(spark, "simhash")
    rows = scratch.save(with_fingerprints(df, id, text, shingle_words))
    classes = rows.groupBy("fp").agg(F.min("id").alias("first"))
    reached = component_labels(close_fingerprints(classes.select("fp"), most_bits)).withColumnRenamed("id", "fp")
    classes = classes.join(reached, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(df: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``df`` less all but one of each group linked by close fingerprints.

    The row with the smallest non-NULL ``id`` stays.  Rows are told apart by a
    number of their own, so a NULL ``id`` counts as any other row and of rows that
    share an ``id`` and a group just one stays.
    """
    scratch = ScratchTables(df.sparkSession, "near-copies")
    rows = scratch.save(df.select(F.struct(*df.columns).alias("_doc"), F.monotonically_increasing_id().alias("_row")))
    texts = rows.select("_row", F.col("_doc")[text].alias("_text"))
    groups = simhash_groups(texts, "_row", "_text", shingle_words, most_bits).select("_row", "component_id")
    sizes = groups.groupBy("component_id").count().where("count > 1")
    copies = scratch.save(groups.join(sizes, "component_id").join(rows.select("_row", F.col("_doc")[id].alias("_id")), "_row"))
    stays = copies.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row"))["_row"].alias("_row"))
    dropped = copies.select("_row").join(stays, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select("_doc.*")
