"""Iterative graph operators against plain-Python versions of the same definitions."""

import collections
import datetime as dt
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from linkgraph.operators.intervals import overlap_counts
from linkgraph.plans import graph_jobs
from linkgraph.plans.graph import employment_edges


def _graph(spark, sf001):
    g = graph_jobs.assemble_graph(spark, sf001).toPandas()
    ids = sorted(set(g[(g.element == "vertex") & g.id.notna()].id))
    e = g[(g.element == "edge") & g.src.isin(ids) & g.dst.isin(ids)]
    return ids, list(zip(e.src, e.dst))


def test_pagerank_components_and_reach_match_python(spark, sf001):
    ids, edges = _graph(spark, sf001)
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    s = np.array([idx[a] for a, _ in edges])
    d = np.array([idx[b] for _, b in edges])
    out = np.bincount(s, minlength=n).astype(float)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        nr = 0.15 / n + 0.85 * (np.bincount(d, weights=r[s] / out[s], minlength=n) + r[out == 0].sum() / n)
        done = np.abs(nr - r).max() < 1e-16
        r = nr
        if done:
            break
    got = {row.id: row.rank for row in graph_jobs.vertex_pagerank(spark, sf001).collect()}
    assert len(got) == n
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in ids) < 1e-4

    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in zip(s, d):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {row.id: row.component for row in graph_jobs.graph_components(spark, sf001).collect()}
    assert comp == {ids[i]: ids[find(i)] for i in range(n)}

    adj = collections.defaultdict(set)
    for a, b in zip(s, d):
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    seeds = {r.uuid for r in graph_jobs.workspace(spark, sf001).table("pessoa_fisica").where("sensivel = 1").collect()}
    dist = collections.defaultdict(list)
    for seed in seeds:
        seen = {idx[seed]: 0}
        frontier = [idx[seed]]
        for k in range(1, 4):
            nxt = []
            for x in frontier:
                for y in adj[x]:
                    if y not in seen:
                        seen[y] = k
                        nxt.append(y)
            frontier = nxt
        for v, k in seen.items():
            dist[v].append(k)
    expected = {ids[v]: (min(ks), ks.count(min(ks))) for v, ks in dist.items()}
    got = {row.id: (row.hops, row.seeds) for row in graph_jobs.k_hop_flag_reach(spark, sf001).collect()}
    assert got == expected


def test_interval_sweep_matches_pairwise_overlaps(spark):
    rnd = random.Random(3)
    base = dt.datetime(2000, 1, 1)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(days=rnd.randrange(0, 400))
        end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randrange(0, 60))
        rows.append((f"k{rnd.randrange(0, 6)}", f"i{i}", start, end))
    rows.append(("k0", "touch-a", base, base + dt.timedelta(days=5)))
    rows.append(("k0", "touch-b", base + dt.timedelta(days=5), base + dt.timedelta(days=9)))
    backwards = ("k1", "backwards", base + dt.timedelta(days=90), base)  # holds no instant
    df = spark.createDataFrame([*rows, backwards], "key string, iid string, s timestamp_ntz, e timestamp_ntz")
    got = {r.iid: r.overlaps for r in overlap_counts(df, ["key"], "s", "e", "iid").collect()}
    far = dt.datetime(9999, 1, 1)
    for key, iid, s, e in rows:
        n = sum(1 for k2, j2, s2, e2 in rows if k2 == key and j2 != iid and s2 <= (e or far) and s <= (e2 or far))
        assert got[iid] == n, iid


def test_one_key_with_many_intervals(spark):
    n = 200_000
    df = spark.range(n).selectExpr(
        "'k' AS key", "id", "TIMESTAMP_NTZ'1990-01-01' + make_dt_interval(CAST(id * 7919 % 9000 AS INT)) AS s",
        "id * 7919 % 9000 + id % 50 AS last").selectExpr("*", "TIMESTAMP_NTZ'1990-01-01' + make_dt_interval(CAST(last AS INT)) AS e")
    got = overlap_counts(df, ["key"], "s", "e", "id").orderBy("id").toPandas()
    i = np.arange(n)
    start, end = i * 7919 % 9000, i * 7919 % 9000 + i % 50
    expected = np.searchsorted(np.sort(start), end, side="right") - np.searchsorted(np.sort(end), start) - 1
    assert got.overlaps.tolist() == expected.tolist()


def test_overlaps_of_intervals_that_share_their_id_columns_add_up_for_small_and_large_keys(spark):
    rows = [("k", "a", 1, 9), ("k", "a", 2, 3), ("k", "b", 3, 4), ("j", "a", 1, 1), ("j", "b", 2, None)]
    df = spark.createDataFrame(rows, "key string, part string, s int, e int").select(
        "key", "part", *[(F.lit("2000-01-01").cast("timestamp_ntz") + F.make_dt_interval(c)).alias(c) for c in ("s", "e")])
    for many in (100, 3, 2):  # a key with more intervals than this is spread over tasks
        got = overlap_counts(df, ["key"], "s", "e", ["key", "part"], many=many)
        assert {(r.key, r.part): r.overlaps for r in got.collect()} == {
            ("k", "a"): 4, ("k", "b"): 2, ("j", "a"): 0, ("j", "b"): 0}


def test_jobs_need_no_id_to_become_edges(spark):
    persons = spark.createDataFrame([("1", "p")], "num_cpf string, uuid string")
    companies = spark.createDataFrame([("9", "c")], "num_cnpj string, uuid string")
    jobs = spark.sql("SELECT '9' AS cnpj, '1' AS cpf, TIMESTAMP_NTZ'2001-02-03' AS dt_inicio, CAST(NULL AS TIMESTAMP_NTZ) AS dt_fim, 'S' AS vinc_ativo")
    edge = employment_edges(persons, companies, jobs).first()
    assert (edge["id"], edge["src"], edge["dst"]) == (hashlib.sha1(b"912001-02-03 00:00:00").hexdigest(), "p", "c")
