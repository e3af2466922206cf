from pyspark.sql import functions as F

from linkgraph.operators.resolve import MatchRule, flag_listed, latest_per_key, link_records


def test_latest_per_key_keeps_ties_and_all_null_groups(spark):
    df = spark.sql("""SELECT * FROM VALUES ('a', 1, TIMESTAMP_NTZ'2001-01-01'), ('a', 2, TIMESTAMP_NTZ'2002-01-01'),
        ('a', 3, TIMESTAMP_NTZ'2002-01-01'), ('a', 4, NULL), ('b', 5, NULL), ('b', 6, NULL),
        (NULL, 7, TIMESTAMP_NTZ'2009-01-01') AS t(k, i, d)""")
    got = sorted(r.i for r in latest_per_key(df, ["k"], "d").collect())
    assert got == [2, 3, 5, 6]


def test_flag_listed_ignores_repeated_entries(spark):
    people = spark.createDataFrame([("1",), ("2",), (None,)], "cpf string")
    listing = spark.createDataFrame([("1",), ("1",), (None,)], "c string")
    got = sorted((r.cpf or "", r.sensivel) for r in flag_listed(people, listing, "cpf", "c").collect())
    assert got == [("", 0), ("1", 1), ("2", 0)]


def test_link_records_is_a_distinct_union_independent_of_rule_order(spark):
    left = spark.createDataFrame([("p1", "A", "M"), ("p2", "B", "N"), ("p3", "", "")], "uid string, n string, m string")
    right = spark.createDataFrame([(1, "A", "M"), (2, "B", "X"), (3, "", "")], "rid long, rn string, rm string")
    rules = [MatchRule("name", ("n",), ("rn",)), MatchRule("name_mother", ("n", "m"), ("rn", "rm"))]
    a = {tuple(r) for r in link_records(left, right, rules, "uid", "rid").collect()}
    b = {tuple(r) for r in link_records(left, right, list(reversed(rules)), "uid", "rid").collect()}
    assert a == b == {("p1", 1), ("p2", 2), ("p3", 3)}
    skip = [MatchRule("name", ("n",), ("rn",), skip_blank=True)]
    assert {tuple(r) for r in link_records(left, right, skip, "uid", "rid").collect()} == {("p1", 1), ("p2", 2)}
