import datetime as dt
import random

from pyspark.sql import functions as F

from linkgraph.operators.kinship import candidate_parents

SCHEMA_C = "name string, born timestamp_ntz, child_id string, child_rid string"
SCHEMA_P = "name string, born timestamp_ntz, parent_id string, parent_rid string"


def _pairs(spark, children, parents, **kw):
    c = spark.createDataFrame(children, SCHEMA_C)
    p = spark.createDataFrame(parents, SCHEMA_P)
    return {(r.child_id, r.parent_id) for r in candidate_parents(c, p, **kw).collect()}


def test_band_is_inclusive_in_calendar_years(spark):
    parents = [("MARIA", dt.datetime(1960, 1, 1), "m", "rm")]
    children = [("MARIA", dt.datetime(1972, 12, 31), "c1", "r1"), ("MARIA", dt.datetime(1973, 1, 1), "c2", "r2"),
                ("MARIA", dt.datetime(2010, 1, 1), "c3", "r3"), ("MARIA", dt.datetime(2010, 1, 2), "c4", "r4")]
    assert _pairs(spark, children, parents) == {("c2", "m"), ("c3", "m")}


def test_leap_day_parent_band_opens_on_28_february(spark):
    parents = [("ANA", dt.datetime(1960, 2, 29), "m", "rm")]
    children = [("ANA", dt.datetime(1973, 2, 27), "c1", "r1"), ("ANA", dt.datetime(1973, 2, 28), "c2", "r2")]
    assert _pairs(spark, children, parents) == {("c2", "m")}


def test_more_than_limit_candidates_keeps_none(spark):
    five = [("EVA", dt.datetime(1950, 1, i + 1), f"m{i}", f"r{i}") for i in range(5)]
    six = five + [("EVA", dt.datetime(1950, 2, 1), "m5", "r5")]
    child = [("EVA", dt.datetime(1980, 1, 1), "c", "rc")]
    assert len(_pairs(spark, child, five)) == 5
    assert _pairs(spark, child, six) == set()


def test_cap_counts_every_row_of_a_child_id(spark):
    parents = [("EVA", dt.datetime(1950, 1, i + 1), f"m{i}", f"r{i}") for i in range(3)]
    child = [("EVA", dt.datetime(1980, 1, 1), "c", "rc1"), ("EVA", dt.datetime(1980, 1, 1), "c", "rc2")]
    assert _pairs(spark, child, parents) == set()


def test_matches_direct_band_join_on_skewed_random_people(spark):
    rnd = random.Random(7)
    names = ["MARIA"] * 30 + ["ANA", "JOSE", "EVA", "LIA", "RUTE"]
    base = dt.datetime(1900, 1, 1)
    people = [(rnd.choice(names), base + dt.timedelta(days=rnd.randrange(0, 120 * 365)), f"id{i}", f"r{i}")
              for i in range(400)]
    # Repeated rows of one child ID and a leap-day parent among the made-up people.
    people += [people[0][:3] + ("rdup",), ("ANA", dt.datetime(1960, 2, 29), "leap", "rleap")]
    children, parents = people, people[::2]

    def add(d, years):
        try:
            return d.replace(year=d.year + years)
        except ValueError:
            return d.replace(year=d.year + years, day=28)

    raw = [(c[2], p[2], c[3]) for c in children for p in parents
           if c[0] == p[0] and add(p[1], 13) <= c[1] <= add(p[1], 50)]
    per_child: dict[str, int] = {}
    for cid, _pid, _ in raw:
        per_child[cid] = per_child.get(cid, 0) + 1
    expected = {(c, p) for c, p, _ in raw if per_child[c] <= 5}
    assert _pairs(spark, children, parents) == expected
    got_rows = candidate_parents(spark.createDataFrame(children, SCHEMA_C), spark.createDataFrame(parents, SCHEMA_P))
    assert got_rows.count() == sum(1 for c, p, _ in raw if per_child[c] <= 5)
    assert got_rows.where(F.col("child_id").isNull()).count() == 0


def test_children_meet_only_the_days_on_which_candidates_were_born(spark):
    # Leap-day bands open together with those of the day before and may close after them.
    parents = [("EVA", dt.datetime(1960, 2, 28), "m1", "p1"), ("EVA", dt.datetime(1960, 2, 29), "m2", "p2")]
    children = [("EVA", dt.datetime(1980, 2, 29), "c", "r1"), ("EVA", dt.datetime(1973, 2, 28), "d", "r2")]
    assert _pairs(spark, children, parents, max_years=20) == {("c", "m2"), ("d", "m1"), ("d", "m2")}
    found = candidate_parents(spark.createDataFrame(children, SCHEMA_C), spark.createDataFrame(parents, SCHEMA_P))
    assert "year(" not in found._jdf.queryExecution().optimizedPlan().toString()
