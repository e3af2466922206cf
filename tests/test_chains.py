"""Chain and cluster jobs on the sample tables against plain-Python versions."""

import collections

from pyspark.sql import functions as F

from linkgraph.plans import graph_jobs, jobs
from linkgraph.sources import read_table


def _reach(adj, start):
    seen, frontier, depth = {}, [start], 0
    while frontier:
        depth += 1
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in seen:
                    seen[y] = depth
                    nxt.append(y)
        frontier = nxt
    return seen


def test_lineage_depth_matches_python(spark, sf001):
    edges = [(r.src, r.dst) for r in jobs.mother_edges(spark, sf001).unionByName(
        jobs.father_edges(spark, sf001)).select("src", "dst").collect()]
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    memo = {}
    children = list(adj)

    def depth(v):
        if v not in memo:
            parents = adj.get(v, set())
            memo[v] = 0 if not parents else 1 + max(depth(p) for p in parents)
        return memo[v]
    expected = {v: (depth(v), len(_reach(adj, v))) for v in children}
    got = {r.uuid: (r.depth, r.ancestors) for r in graph_jobs.lineage_depth(spark, sf001).collect()}
    assert got == expected


def test_ownership_closure_matches_python(spark, sf001):
    stakes = [(r.cnpj_socio, r.cnpj) for r in read_table(spark, sf001, "partners").collect()
              if r.cnpj_socio and r.cnpj]
    adj = collections.defaultdict(set)
    for a, b in stakes:
        adj[a].add(b)
    expected = {(o, d): k for o in list(adj) for d, k in _reach(adj, o).items() if o != d}
    got = {(r.owner, r.owned): r.depth for r in graph_jobs.company_ownership_closure(spark, sf001).collect()}
    assert got == expected


def test_entity_clusters_match_union_find(spark, sf001):
    got = {r.record: r.cluster for r in graph_jobs.person_entity_clusters(spark, sf001).collect()}
    persons = jobs.merge_persons(spark, sf001).select("uuid", "num_cpf", "num_rg").collect()
    links = graph_jobs.workspace(spark, sf001).table("case_person_links").collect()
    parent = {r: r for r in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    by_uuid = collections.defaultdict(list)
    for p in persons:
        by_uuid[p.uuid].append(p)
        if p.num_cpf is not None and p.num_rg is not None:
            union(f"tax:{p.num_cpf}", f"card:{p.num_rg}")
    for link in links:
        for p in by_uuid[link.uuid]:
            for rec in ([f"tax:{p.num_cpf}"] if p.num_cpf is not None else []) + (
                    [f"card:{p.num_rg}"] if p.num_rg is not None else []):
                union(f"party:{link.pesf_pess_dk}", rec)
    assert got == {r: find(r) for r in got}
    natural = read_table(spark, sf001, "party_people").where(F.col("pesf_pess_dk").isNotNull()).count()
    assert sum(1 for r in got if r.startswith("party:")) == natural
