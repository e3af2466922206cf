"""Personal data in texts: fixed formats, and further spans found by weak supervision.

Spans that could be personal (numbers with or without separators, identifiers of
letters and digits, masked mail addresses) are judged by labelers that vote for, against or not at all: the span's exact format,
a gazetteer of number prefixes and mail hosts, the words before it and its number
of digits.  Nobody has labelled these spans.  Expectation-maximisation estimates
from the agreement of the votes how reliable each labeler is and how likely each
span is personal; a naive Bayes classifier of the span's own features is trained
on those likelihoods and decides.

Texts are read once.  What follows works on the few spans found.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.spans import SPANS
from linkgraph.sources.scratch import ScratchTables

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that the classifier adds.
LEARNED = "personal"

_LOCAL = "[A-Za-z0-9._%+-]"
# Quantifiers are possessive where the next character cannot be part of the run, so that long runs take linear time.
# A match starts where a run starts, or where the match before it ended.
_FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be personal besides: identifiers of letters and digits (account and passport numbers), digits without a plus
#: sign, grouped (perhaps after a prefix of one digit) or in one run, and addresses written out in words.
_MAYBE = (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}+(?:\x20?[0-9A-Z]{1,3})?+(?![0-9A-Za-z])"
          r"|(?<![0-9A-Za-z])[A-Z]{1,3}[0-9]{6,9}[A-Z]?(?![0-9A-Za-z])"
          r"|(?<![0-9A-Za-z.+(])(?<![0-9)]-)(?:[0-9][.-]|[0178]\x20)?\(?[0-9]{2,5}\)?(?:[\x20.-]{1,2}[0-9]{2,6}){1,5}+(?![0-9A-Za-z])"
          r"|(?<![0-9A-Za-z.+])(?<![0-9)]-)[0-9]{7,19}+(?![0-9A-Za-z]|\.[0-9])"
          r"|\b[a-z0-9._]{2,40}\x20?[\[(](?:at|AT)[\])]\x20?[a-z0-9-]{2,40}\x20?[\[(](?:dot|DOT)[\])]\x20?[a-z]{2,10}\b")
_CONTEXT_CHARS = 40
#: Words that announce personal data, and words that announce other numbers.
_FOR = r"(?i)\b(?:phone|tel|telefon|call|fax|mobile|cell|contact|mail|ssn|passport|iban|account|born|dob|whatsapp)\b"
_AGAINST = r"(?i)\b(?:version|page|chapter|section|isbn|issn|figure|table|no|nr|score|total|price|year)\b|[$€£#]\s*$"
#: Gazetteer: free mail hosts and prefixes of numbers without a subscriber (service numbers, years).
_HOSTS = r"(?i)gmail|outlook|hotmail|yahoo|proton|icloud"
_NO_SUBSCRIBER = r"^\(?(?:0?800|900|19[0-9]{2}|20[0-9]{2})\b"
LABELERS = ("format", "gazetteer", "context", "digits")
#: Labelers of which one must have voted for a span that is reported: a fitting number of digits is not enough.
EVIDENCE = ("format", "gazetteer", "context")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _account_check(value: Column) -> Column:
    """Whether a value has the form and the check digits of an international account number (ISO 7064, modulo 97)."""
    plain = F.replace(value, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        digit = F.ascii(sign) - F.when(sign >= "A", 55).otherwise(48)
        return (rest * F.when(digit > 9, 100).otherwise(10) + digit) % 97

    return value.rlike("^[A-Z]{2}[0-9]{2}") & F.length(plain).between(15, 34) & (
        F.aggregate(F.split(moved, ""), F.lit(0), add) == 1)


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Each match of ``pattern``, with the length and the end of the text between it and the match before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values, lambda gap, value: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
        value.alias("value")))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a format also has the right numbers."""
    part = r"0*+(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5]|(?<=0))"
    n = F.length(_digits(value))
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", n.between(13, 19) & _luhn(_digits(value)))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _votes(before: Column, value: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for personal, -1 against, 0 without an opinion."""
    n = F.length(_digits(value))
    written_out = value.rlike("(?i)[\\[(]at[\\])]")
    lettered = value.rlike("^[A-Z]")
    return {
        "format": F.when(written_out | _account_check(value) | value.rlike(
            r"^(?:[0-9][-.\x20])?(?:\([0-9]{3}\)\s?|[0-9]{3}[-.])[0-9]{3}-[0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1)
        .when(value.rlike(r"^[0-9]+[.\x20][0-9]+$|^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), -1).otherwise(0),
        "gazetteer": F.when(value.rlike(_HOSTS), 1).when(value.rlike(_NO_SUBSCRIBER), -1).otherwise(0),
        "context": F.when(before.rlike(_FOR), 1).when(before.rlike(_AGAINST), -1).otherwise(0),
        "digits": F.when(written_out | lettered, 0).when(n.between(9, 12), 1).when((n < 7) | (n > 15), -1).otherwise(0),
    }


def _features(before: Column, value: Column) -> dict[str, Column]:
    """What the classifier sees of a span."""
    return {
        "n": F.least(F.length(_digits(value)), F.lit(20)),
        "groups": F.least(F.size(F.split(value, r"[\x20.-]+")), F.lit(6)),
        "mark": F.regexp_extract(value, r"[\x20.\-(]", 0),
        "letters": F.length(F.regexp_extract(value, "^[A-Z]{0,3}", 0)),
        "said": F.when(before.rlike(_FOR), 1).when(before.rlike(_AGAINST), -1).otherwise(0),
    }


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """How likely a span with each pattern of votes is personal, from how often the patterns occur.

    Labelers are taken as independent given the truth.  The start trusts each of
    them somewhat; each vote's chance given the truth is smoothed by one case.
    """
    likely = {votes: 1 / (1 + exp(1.0 - 1.5 * sum(votes))) for votes in patterns}
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        personal = sum(n * likely[v] for v, n in patterns.items())
        sides = []
        for weight, chance in ((personal, lambda v: likely[v]), (total - personal, lambda v: 1 - likely[v])):
            votes = [{vote: (1 + sum(n * chance(v) for v, n in patterns.items() if v[i] == vote)) / (3 + weight)
                      for vote in (-1, 0, 1)} for i in range(len(LABELERS))]
            sides.append(lambda v, votes=votes, weight=weight: log((1 + weight) / (2 + total)) + sum(
                log(votes[i][vote]) for i, vote in enumerate(v)))
        likely = {v: 1 / (1 + exp(min(50.0, sides[1](v) - sides[0](v)))) for v in patterns}
    return likely


def _train(spans: DataFrame) -> Column:
    """Log-odds that a span is personal, as an expression over its feature columns."""
    names = list(_features(F.lit(""), F.lit("")))
    counts = [(tuple(r[:len(LABELERS)]), r["count"]) for r in spans.groupBy(*LABELERS).count().collect()]
    likely = estimate_reliability(dict(counts))
    if not likely:
        return F.lit(-1.0)
    chance = reduce(lambda rest, v: F.when(
        reduce(Column.__and__, [F.col(name) == vote for name, vote in zip(LABELERS, v[0])]), F.lit(v[1])).otherwise(rest),
        likely.items(), F.lit(0.0))
    by_value = spans.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in names])).alias("f"),
        chance.alias("p")).groupBy("f.feature", "f.value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    table = by_value.collect()  # a few dozen values in all
    yes, no = (sum(r[side] for r in table if r["feature"] == names[0]) for side in ("yes", "no"))
    odds = F.lit(log((yes + 1) / (no + 1)))
    for f in names:
        known = {r["value"]: log((r["yes"] + 0.5) / (yes + 1)) - log((r["no"] + 0.5) / (no + 1))
                 for r in table if r["feature"] == f}
        odds += reduce(lambda rest, kv: F.when(F.col(f).cast("string") == kv[0], F.lit(kv[1])).otherwise(rest),
                       sorted(known.items()), F.lit(0.0))
    return odds


def _apart(spans: DataFrame, taken: DataFrame) -> DataFrame:
    """Those of ``spans`` that overlap none of ``taken``: each is compared with the nearest ones before and after it."""
    both = spans.withColumn("_own", F.lit(True)).unionByName(taken.withColumn("_own", F.lit(False)))
    up_to = lambda order: Window.partitionBy("_row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ended = F.max(F.when(~F.col("_own"), F.col("end"))).over(up_to(F.col("start").asc()))
    begins = F.min(F.when(~F.col("_own"), F.col("start"))).over(up_to(F.col("start").desc()))
    return (both.withColumns({"_ended": ended, "_begins": begins})
            .where(F.col("_own") & F.coalesce(F.col("_ended") <= F.col("start"), F.lit(True))
                   & F.coalesce(F.col("_begins") >= F.col("end"), F.lit(True))).select(*spans.columns))


def find_personal_data(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, spans)`` for each row: kind, start and end (exclusive, in characters) of personal data.

    Spans of the fixed formats (``KINDS``) are always returned; those of kind
    ``personal`` are added where the classifier is confident, something besides the
    number of digits speaks for them and no other span lies.  A NULL text counts as empty; repeated rows give repeated results.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    any_digit = whole.rlike("[0-9]")
    none = F.array().cast("array<struct<kind:string,gap:int,before:string,value:string>>")
    wanted = {"email": whole.contains("@"), "phone": whole.contains("+"), "maybe": any_digit | whole.rlike("(?i)[\\[(]at[\\])]")}
    rows = ScratchTables(df.sparkSession, "personal").save(df.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id).alias("_id"),
        F.concat(*[F.when(wanted.get(kind, any_digit), _found(whole, kind, pattern)).otherwise(none)
                   for kind, pattern in (_FORMATS | {"maybe": _MAYBE}).items()]).alias("found")))

    so_far = Window.partitionBy("_row", "kind").orderBy("_at")
    spans = (rows.select("_row", F.posexplode("found").alias("_at", "_match")).select("_row", "_at", "_match.*")
             .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
             .withColumn("start", F.col("end") - F.length("value")))
    fixed = spans.where((F.col("kind") != "maybe") & _valid(F.col("kind"), F.col("value")))
    before, value = F.col("before"), F.col("value")
    maybe = spans.where("kind = 'maybe'").withColumns(_votes(before, value) | _features(before, value))
    told = reduce(Column.__or__, [F.col(labeler) == 1 for labeler in EVIDENCE])
    learned = maybe.where((_train(maybe) > 0) & told).withColumn("kind", F.lit(LEARNED))
    columns = ["_row", F.struct("kind", "start", "end").alias("span")]
    learned = _apart(learned.select("_row", "kind", "start", "end"), fixed.select("_row", "kind", "start", "end"))
    by_row = fixed.select(*columns).unionByName(learned.select(*columns)).groupBy("_row").agg(
        F.array_sort(F.collect_list("span")).cast(SPANS).alias("spans"))
    return rows.select("_row", "_id").join(by_row, "_row", "left").select(
        F.col("_id").alias(id), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
