import random
import re
from collections import Counter

from pyspark.sql import functions as F

from linkgraph.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measured(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated), sum(c.isalpha() for c in text), sum(c.isupper() for c in text))


def _texts():
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b " * 40, "word " * 8, "word " * 9, "\U0001f600 x|y\n" * 30, "W" * 100_000, "a\x0bb\x0cc\rd"]
    texts += [" ".join(draw.choices("abc", k=draw.randrange(60))) for _ in range(150)]
    return texts + [("Some line of WORDS\n" if n % 2 else "other | line\n") * n + " ".join(map(str, range(n * 9))) for n in range(40)]


def test_measurements_equal_a_plain_count(spark):
    texts = _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("failed", F.lit("an extra column"))
    rows = {r[0]: tuple(r)[1:9] for r in quality_rules.rule_ledger(df).collect()}
    assert [rows[i] for i in range(len(texts))] == [_measured(t) for t in texts]


def test_policies_and_ablations_follow_from_the_bits(spark):
    df = spark.createDataFrame([(n % 90, t) for n, t in enumerate(_texts())], "doc_id long, text string")
    ledger = quality_rules.rule_ledger(df).cache()
    rows = ledger.select("*", *[F.expr(fails).alias(rule) for rule, fails in quality_rules.RULES.items()],
                         *[quality_rules.passes(policy).alias(f"policy {policy}") for policy in quality_rules.POLICIES]).collect()
    for policy, rules in quality_rules.POLICIES.items():
        assert all(r[f"policy {policy}"] == (not any(r[rule] for rule in rules)) for r in rows)
        found = {r["rule"]: (r["failing"], r["only_this"]) for r in quality_rules.ablations(ledger, policy).collect()}
        assert found == {rule: (sum(r[rule] for r in rows), sum(r[rule] and sum(r[other] for other in rules) == 1 for r in rows))
                         for rule in rules}


def test_prose_stays_and_junk_goes(spark):
    prose = "The committee met on Tuesday to discuss the harbour plan, and most of its members agreed with the first draft. "
    texts = [prose + "Nobody objected.", prose.upper(), prose.replace(" ", "*** "), prose * 5, "Too short."]
    kept = quality_rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where(
        quality_rules.passes("prose-1"))
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_empty_table(spark):
    ledger = quality_rules.rule_ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert ledger.count() == quality_rules.ablations(ledger, "base").count() == 0
