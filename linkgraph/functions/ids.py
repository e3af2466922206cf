"""Content IDs: SHA-1 hex digests of a row's identity columns.

Two modes exist.

``compat``
    The published ID formula: the columns' text is concatenated with no
    separator, NULL counts as the empty string, timestamps are written
    ``yyyy-MM-dd HH:mm:ss``, numbers as decimal text, and every non-ASCII
    character is deleted before hashing.  Different rows can collide
    (``('1', '23')`` and ``('12', '3')``), which is why it is not the only mode.

``safe``
    A namespace, then each field as ``<length>:<text>`` or a NULL marker,
    joined by a unit separator and hashed as UTF-8.  It keeps accents and never
    confuses NULL with ``''`` or shifts characters between fields.

Both are built from native expressions, so they run inside whole-stage code
generation instead of a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NON_ASCII = r"[^\x00-\x7F]"
UNIT_SEPARATOR = "\u001f"
NULL_MARKER = "\u0000"


def as_text(column: Column, dtype: T.DataType) -> Column:
    """Render a column as the text that content IDs hash."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(column, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return column
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Plain decimal notation: 12345678.0 must not become 1.2345678E7.
        return F.regexp_replace(
            F.regexp_replace(column.cast("decimal(38,10)").cast("string"), r"0+$", ""),
            r"\.$", ".0")
    return column.cast("string")


def _typed(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [as_text(F.col(c), types[c]) for c in cols]


def content_id(
    df: DataFrame, cols: Sequence[str], *, mode: str = "compat", namespace: str = ""
) -> Column:
    """SHA-1 content ID of ``cols`` of ``df`` (see the module docstring)."""
    parts = _typed(df, cols)
    if mode == "compat":
        return F.sha1(F.regexp_replace(F.concat_ws("", *parts), NON_ASCII, ""))
    if mode == "safe":
        fields = [
            F.when(p.isNull(), F.lit(NULL_MARKER)).otherwise(
                F.concat(F.length(p).cast("string"), F.lit(":"), p))
            for p in parts
        ]
        return F.sha1(F.concat_ws(UNIT_SEPARATOR, F.lit(namespace), *fields))
    raise ValueError(f"unknown content ID mode {mode!r}")


def edge_id(label: str, *parts: Column) -> Column:
    """Deterministic ID of one edge row.

    ``parts`` must tell apart every row the rule emits, normally the endpoint
    IDs plus the source-row keys (``_rid``) of the joined rows, so parallel
    edges between the same vertices keep distinct IDs.
    """
    return F.sha1(F.concat_ws(UNIT_SEPARATOR, F.lit(label), *[F.coalesce(p.cast("string"), F.lit(NULL_MARKER)) for p in parts]))


def packed_id(column: Column) -> Column:
    """An ID as bytes, for moving rows between tasks: hex digests take half their length, other text one byte more."""
    digest = F.unhex(column)
    return F.when(F.lower(F.hex(digest)) == column, F.concat(F.lit(b"\x01"), digest)).otherwise(
        F.concat(F.lit(b"\x00"), column.cast("binary")))


def unpacked_id(column: Column) -> Column:
    """The ID behind :func:`packed_id`."""
    rest = F.substr(column, F.lit(2))
    return F.when(F.substring(column, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
