"""Shortest paths and lasting person IDs compared with plain searches over small random tables."""

import random
from collections import Counter

import pytest
from linkgraph.plans import history_jobs


def _paths(neighbours, start, goal, most):
    """All shortest paths from ``start`` to ``goal`` with at most ``most`` steps."""
    paths = [[start]]
    for _ in range(most):
        paths = [[*p, n] for p in paths for n in neighbours.get(p[-1], ()) if n not in p]
        found = [p for p in paths if p[-1] == goal]
        if found:
            return found
    return []


def test_person_ids_pass_to_the_cluster_with_most_records(spark):
    rng = random.Random(5)
    old = {f"r{i}": f"p{rng.randrange(12)}#1" for i in range(60)}
    new = {f"r{i}": f"c{rng.randrange(15)}" for i in range(20, 90)}
    shared = Counter((new[r], old[r]) for r in new if r in old)
    heir = {p: min((-n, c) for (c, q), n in shared.items() if q == p)[1] for _, p in shared}
    expected = {}
    for c in set(new.values()):
        ids = sorted(p for d, p in shared if d == c)
        own = [(-shared[c, p], p) for p in ids if heir[p] == c]
        expected[c] = (min(own)[1] if own else f"{c}#2", ids)
    got = history_jobs.carry_ids(spark.createDataFrame(list(old.items()), "record string, person_id string"),
                                 spark.createDataFrame(list(new.items()), "record string, cluster string"), load=2)
    assert {r["cluster"]: (r["person_id"], r["previous_ids"]) for r in got.collect()} == expected
    assert len({person for person, _ in expected.values()}) == len(expected)


def test_an_unchanged_load_keeps_every_person_id(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    ids = history_jobs.stable_person_ids(spark, source, source)
    assert ids.where("person_id <> concat(cluster, '#1') OR previous_ids <> array(person_id)").count() == 0 < ids.count()
