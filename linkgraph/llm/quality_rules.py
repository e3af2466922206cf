"""Quality rules kept in a ledger of bits.

Every rule is evaluated once for each document.  The ledger stores what was
measured and one bit for each rule that failed.  A policy is a set of rules, that
is, a mask: whether a document stays under it is one bitwise AND, so a policy can
be changed, compared with an earlier version or taken apart rule by rule
(:func:`ablations`) without reading a text again.

Bits are never reused: a new rule takes the next one, and a policy that has been
used keeps its name and its rules, so that ledgers of different age agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.text import WORD

#: Words in the windows whose repeats are counted.
WINDOW_WORDS = 8

#: What fails a document, in the order of the ledger's bits, over the measurements of :func:`rule_ledger`.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "2 * n_letters < word_chars",
    "mostly_capitals": "2 * n_capitals > n_letters",
}

#: Rules of each policy, by version.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "prose-1": tuple(RULES),
}


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once for the row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_in_repeated_windows(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many of ``words`` lie in a run of ``width`` words that the array holds more than once.

    Runs are compared by a 64-bit hash and sorted within the row, so the work
    grows with n log n for a text of n words.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)),
                          lambda at: F.struct(F.xxhash64(F.slice(words, at, width)).alias("h"), at.alias("at")))

    def repeated(runs: Column) -> Column:
        same = lambda run, at: F.coalesce(F.get(runs, at)["h"] == run["h"], F.lit(False))
        return F.filter(runs, lambda run, i: same(run, i - 1) | same(run, i + 1))

    starts = F.array_sort(F.transform(_let(F.sort_array(windows), repeated), lambda run: run["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + width - F.greatest(at, seen["end"])).alias("n"), (at + width).alias("end")))
    return F.when(F.size(words) > width, covered["n"]).otherwise(0).cast("long")


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules`` in the ledger."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, measurements, failed)`` for each row of ``df``; bit ``i`` of ``failed`` is set if rule ``i`` failed.

    Words are runs of characters other than white space.  Measured are ``n_words``,
    the characters in them (``word_chars``), ``n_symbols`` such as # and |,
    ``n_lines`` with a word, those equal to an earlier one (``n_dup_lines``),
    ``n_repeat_words`` in windows that occur twice or more, ``n_letters`` and
    ``n_capitals``.  A NULL text counts as an empty one, which fails the rule on few
    words only.  Repeated rows and NULL identifiers give a row each; other columns
    are left out.
    """
    count = lambda others: F.length(F.regexp_replace("_text", others, "")).cast("long")
    measured = (
        df.select(F.col(id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumns({"_words": F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)),
                      "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))})
        .select(
            "_id", F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            count(r"[^#*$%&|<>]+").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            words_in_repeated_windows(F.col("_words")).alias("n_repeat_words"),
            count(r"\P{L}+").alias("n_letters"), count(r"\P{Lu}+").alias("n_capitals")))
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0).cast("long") for bit, fails in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits)).withColumnRenamed("_id", id)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a document stays under a policy, from its bits in the ledger."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, failing, only_this)`` for each rule of ``policy``, from the ledger alone.

    ``failing`` counts the documents that fail the rule, ``only_this`` those that
    would stay if the policy did without it.  Documents are first counted by
    their bits, so the shuffle carries one row for each combination that occurs.
    """
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    by_bits = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    where = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("count"))), F.lit(0)).alias
    return (by_bits.select("bits", "count", F.inline(rules)).groupBy("rule").agg(
        where(F.col("bits").bitwiseAND(F.col("bit")) != 0)("failing"), where(F.col("bits") == F.col("bit"))("only_this")))
