"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts the rows (cheap for the lookup tables it is used on).
    Beyond ``max_rows`` the frame is returned unchanged and the planner falls
    back to a shuffle join, so a lookup that grows with the data never
    overwhelms executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


#: Most keys whose hashes are shipped whole to every task, 8 bytes each.
HASH_LIMIT = 1_000_000


def likely_matches(df: DataFrame, columns: list[str], keys: DataFrame, max_keys: int = HASH_LIMIT) -> DataFrame:
    """Rows of ``df`` of which one of ``columns`` has the hash of a key (the first column of ``keys``).

    No row with a key is lost, and few others stay, so an exact join that follows
    moves little.  With more than ``max_keys`` keys ``df`` is returned unchanged.
    """
    hashes = keys.select(F.xxhash64(keys.columns[0]).alias("_hash")).distinct()
    if hashes.limit(max_keys + 1).count() > max_keys:
        return df
    out, found = df, F.lit(False)
    for c in columns:
        out = out.join(F.broadcast(hashes.withColumnRenamed("_hash", f"_hash_{c}")), F.xxhash64(c) == F.col(f"_hash_{c}"), "left")
        found |= F.col(f"_hash_{c}").isNotNull()
    return out.where(found).select(*df.columns)
