"""Search documents: multi-valued packing, conforming, a term index and lookup.

The index is a postings table ``(collection, field, term, uuid, tf)``:
tokenised fields are split on runs of whitespace and lower-cased, exact fields
give their whole value as one term.  Lookup finds the best ``k`` documents per query in
lists made beforehand for every set of terms that occurs together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.sources.scratch import ScratchTables

PACK_SEPARATOR = "#"
PACK_ESCAPE = "\\"
#: Terms of a query or document up to which every choice of them is looked up at once.
MOST_TERMS = 8


def pack_multivalued(values: Column) -> Column:
    """Sorted elements joined by ``#``, with ``\\`` written ``\\\\`` and ``#`` written ``\\#``.

    An empty or NULL array packs to NULL.
    """
    escaped = F.transform(
        F.array_sort(values),
        lambda x: F.replace(F.replace(x, F.lit(PACK_ESCAPE), F.lit(PACK_ESCAPE * 2)),
                            F.lit(PACK_SEPARATOR), F.lit(PACK_ESCAPE + PACK_SEPARATOR)))
    return F.when(F.size(values) > 0, F.array_join(escaped, PACK_SEPARATOR))


def unpack_multivalued(packed: Column) -> Column:
    """Inverse of :func:`pack_multivalued`; NULL gives an empty array.

    Appending one separator makes every element end with an unescaped ``#``,
    so each element is exactly one match of ``(escape pair | other char)*#``.
    """
    element = r"(?s)((?:\\.|[^\\#])*)#"
    parts = F.regexp_extract_all(F.concat(packed, F.lit(PACK_SEPARATOR)), F.lit(element), 1)
    unescaped = F.transform(parts, lambda x: F.regexp_replace(x, r"(?s)\\(.)", "$1"))
    return F.when(packed.isNull(), F.array().cast("array<string>")).otherwise(unescaped)


def one_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the smallest by ``order`` (NULLs first), then the other columns.

    A partial ``min`` aggregate, so a key repeated on many rows never gathers
    them in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key])


@dataclass(frozen=True)
class CollectionSpec:
    """Field kinds of one search collection."""

    name: str
    text: tuple[str, ...] = ()
    exact: tuple[str, ...] = ()
    multi_text: tuple[str, ...] = ()
    key: str = "uuid"
    extra: Mapping[str, str] = field(default_factory=dict)


def tokens(value: Column) -> Column:
    """Whitespace tokens of a text value, lower-cased, empty tokens dropped."""
    return F.filter(F.split(F.lower(value), r"\s+"), lambda t: t != "")


def _counted(terms: Column) -> Column:
    """Each distinct element of a sorted array with its number of occurrences as ``tf``."""
    starts = F.filter(F.sequence(F.lit(1), F.size(terms)), lambda i: (i == 1) | (F.get(terms, i - 1) != F.get(terms, i - 2)))
    ends = F.concat(F.slice(starts, 2, F.size(terms)), F.array(F.size(terms) + 1))
    return F.zip_with(starts, ends, lambda start, end: F.struct(
        F.get(terms, start - 1)["field"].alias("field"), F.get(terms, start - 1)["term"].alias("term"),
        (end - start).cast("long").alias("tf")))


def _of_field(name: str, terms: Column) -> Column:
    return F.transform(terms, lambda t: F.struct(F.lit(name).alias("field"), t.alias("term")))


def postings(docs: DataFrame, spec: CollectionSpec) -> DataFrame:
    """``(collection, field, term, uuid, tf)`` for one collection (repeated keys count once).

    Terms are counted within their document, so documents are moved once, to find
    repeated keys, and postings not at all.
    """
    d = one_per_key(docs, spec.key, [c for c in docs.columns if c != spec.key])
    none = F.array().cast("array<string>")
    values = {f: tokens(F.col(f)) for f in spec.text}
    values |= {f: F.flatten(F.transform(f, lambda v: F.coalesce(tokens(v), none))) for f in spec.multi_text}
    values |= {f: F.array_compact(F.array(F.col(f).cast("string"))) for f in spec.exact}
    # Each field by itself: (field, term) pairs of all fields at once would sort longer arrays.
    held = [_of_field(f, F.array_sort(F.coalesce(v, none))) for f, v in values.items()]
    listed = d.select(F.col(spec.key).alias("uuid"), F.concat(*held).alias("_terms")).where(F.size("_terms") > 0)
    return listed.select("uuid", F.inline(_counted(F.col("_terms")))).select(
        F.lit(spec.name).alias("collection"), "field", "term", "uuid", "tf")


def term_index(collections: Sequence[tuple[DataFrame, CollectionSpec]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [postings(df, spec) for df, spec in collections])


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, tiebreak: str,
          salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per group under ``order``, numbered ``rank`` 1..k.

    Two rounds: the top ``k`` within ``(group, salt)`` buckets first, so a group
    with a huge number of candidates is ranked in many small tasks, then the
    top ``k`` among the survivors of each group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(tiebreak), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def _choices(items: Column) -> Column:
    """Every non-empty choice of an array's elements, each in the array's order."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(items)).cast("int") - 1)
    return F.transform(masks, lambda mask: F.filter(items, lambda _, i: F.getbit(mask, i) == 1))


def _best_first() -> list[Column]:
    return [F.col("matched").desc(), F.col("tf_sum").desc(), F.col("uuid").asc()]


def top_lists(index: DataFrame, k: int) -> DataFrame:
    """``(terms, matched, tf_sum, uuid)``: the ``k`` best documents that hold all of ``terms``, for each set of terms.

    Covers documents of up to ``MOST_TERMS`` terms.  Spark drops what cannot be
    among the first ``k`` before the shuffle, so a common term makes no large group.
    """
    docs = index.groupBy("uuid").agg(F.array_sort(F.collect_list(F.struct("term", "tf"))).alias("_held"))
    sets = (docs.where(F.size("_held") <= MOST_TERMS).select("uuid", F.explode(_choices(F.col("_held"))).alias("_set"))
            .select("uuid", F.col("_set.term").alias("terms"), F.size("_set").cast("long").alias("matched"),
                    F.aggregate("_set.tf", F.lit(0).cast("long"), lambda total, tf: total + tf).alias("tf_sum")))
    order = Window.partitionBy("terms").orderBy(F.col("tf_sum").desc(), F.col("uuid").asc())
    return sets.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).select(
        "terms", "matched", "tf_sum", "uuid")


def lookup(index: DataFrame, queries: DataFrame, k: int = 10, lists: DataFrame | None = None) -> DataFrame:
    """Best ``k`` documents per query.

    ``queries`` has ``query`` and ``term``; ``index`` has ``term``, ``uuid``,
    ``tf``, one row per term and document of one collection and field.  A
    document's score is (query terms matched, summed tf), ties broken by ID.

    ``lists`` are the index's :func:`top_lists` for ``k`` or more documents; pass
    the written ones to use them again.  If a document is missing from the list of
    the terms that it shares with a query, ``k`` others score higher.  So each
    query reads at most ``k`` rows for each choice of its terms, however common they
    are.  Documents with more than ``MOST_TERMS`` terms are searched term by term,
    and longer queries from their rarest terms on.
    """
    if lists is None:
        lists = top_lists(index, k)
    asked = queries.select("query", "term").where("term IS NOT NULL").distinct()
    terms = asked.groupBy("query").agg(F.array_sort(F.collect_list("term")).alias("_terms"))
    listed = (terms.where(F.size("_terms") <= MOST_TERMS).select("query", F.explode(_choices(F.col("_terms"))).alias("terms"))
              .join(lists, "terms").select("query", "uuid", "matched", "tf_sum"))
    long_docs = index.groupBy("uuid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MOST_TERMS)
    searched = (index.join(long_docs, "uuid", "left_semi").join(asked, "term").groupBy("query", "uuid")
                .agg(F.count(F.lit(1)).alias("matched"), F.sum("tf").alias("tf_sum")))
    found = listed.unionByName(searched).groupBy("query", "uuid").agg(F.max(F.struct("matched", "tf_sum")).alias("_s")).select(
        "query", "uuid", "_s.*")
    best = top_k(found, ["query"], _best_first(), k, "uuid").select(
        "query", F.col("rank").cast("int"), "uuid", "matched", "tf_sum")
    long_queries = terms.where(F.size("_terms") > MOST_TERMS)
    if long_queries.isEmpty():
        return best
    rest = _lookup_from_rarest(index, asked.join(long_queries, "query", "left_semi"), k)
    return best.join(long_queries, "query", "left_anti").unionByName(rest)


def _lookup_from_rarest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """As :func:`lookup`, for queries of any length.

    A document that matches all but ``d - 1`` of a query's terms has one of its
    ``d`` rarest.  So the search starts from the rarest term alone and takes in
    the next one only for queries that have not got ``k`` such documents yet;
    a common surname is searched only where nothing rarer decides.
    """
    scratch = ScratchTables(index.sparkSession, "lookup")
    index = index.select("term", "uuid", "tf")
    asked = queries.select("query", "term").distinct()
    found = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    whole = Window.partitionBy("query")
    left = scratch.save(asked.join(found, "term").select(
        "query", "term", F.row_number().over(whole.orderBy("docs", "term")).alias("place"), F.count(F.lit(1)).over(whole).alias("terms")))
    order = _best_first()
    results, depth = [], 0
    while depth == 0 or not left.isEmpty():
        depth += 1
        near = left.where(F.col("place") <= depth).join(index, "term").select("query", "uuid").distinct()
        hits = (near.join(left, "query").join(index, ["term", "uuid"]).groupBy("query", "uuid", "terms")
                .agg(F.count(F.lit(1)).alias("matched"), F.sum("tf").alias("tf_sum"))
                .where(F.col("matched") > F.col("terms") - depth))
        best = scratch.save(top_k(hits, ["query"], order, k, "uuid"))
        done = best.groupBy("query", "terms").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") == k) | (F.col("terms") <= depth))
        results.append(best.join(done.select("query"), "query", "left_semi"))
        left = scratch.save(left.join(done, "query", "left_anti"))
    return reduce(DataFrame.unionByName, results).select("query", F.col("rank").cast("int"), "uuid", "matched", "tf_sum")
