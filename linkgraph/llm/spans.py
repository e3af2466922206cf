"""Digests of the spans found in a text: ``array<struct<kind, start, end>>`` columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"


def joined(spans: Column, kinds: tuple[str, ...], by_start: bool) -> Column:
    """``kind:start:end`` of each span, comma-joined; kinds outside ``kinds`` come last among equals.

    Spans are ordered by start and then kind, or by kind and then start.
    """
    place = lambda kind: reduce(lambda rest, k: F.when(kind == k[1], k[0]).otherwise(rest), enumerate(kinds), F.lit(len(kinds)))
    keyed = F.transform(spans, lambda s: F.struct(
        *([s["start"], place(s["kind"])] if by_start else [place(s["kind"]), s["start"]]), s["end"],
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("shown")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["shown"]), ",")


def digest_columns(spans: str, kinds: tuple[str, ...], by_start: bool) -> dict[str, Column]:
    """A count for each of ``kinds``, a digest of the spans of those kinds, and all spans as text."""
    def of(*wanted: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*wanted))

    own = of(*kinds)
    counts = {f"n_{kind}": F.size(of(kind)).cast("long") for kind in kinds}
    return counts | {"base_sha256": F.sha2(joined(own, kinds, by_start), 256), "spans": joined(F.col(spans), kinds, by_start)}
