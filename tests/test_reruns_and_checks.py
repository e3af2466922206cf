"""Components on hard shapes, import checks over faulty tables, changed sources, and vessels."""

import os
import random
import shutil

import pytest
from linkgraph.operators.components import component_labels, update_components
from linkgraph.plans import graph_jobs, jobs
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("seed", [None, 1])
def test_a_long_path_is_one_component_in_few_rounds(spark, seed):
    path = list(range(100_000))
    if seed is not None:
        random.Random(seed).shuffle(path)
    rounds = []
    labels = component_labels(spark.createDataFrame(list(zip(path[:-1], path[1:])), "a long, b long"), rounds)
    assert labels.groupBy("component").count().collect() == [(0, 100_000)]
    assert len(rounds) < 40


def test_components_follow_added_and_removed_edges(spark):
    draw = random.Random(8)
    edge = lambda top: tuple(sorted(draw.sample(range(top), 2)))
    old = {edge(300) for _ in range(170)}
    removed, added = set(draw.sample(sorted(old), 25)), {edge(330) for _ in range(30)} | {(400, None)}
    frame = lambda edges: spark.createDataFrame(sorted(edges, key=str), "a long, b long")
    now = (old - removed) | added
    labels = component_labels(frame(old))
    updated = {r["id"]: r["component"] for r in update_components(labels, frame(now), frame(added), frame(removed)).collect()}
    afresh = {r["id"]: r["component"] for r in component_labels(frame(now)).collect()}
    assert updated == {n: afresh.get(n, n) for n in updated} and updated.keys() >= afresh.keys()
    grown = {r["id"]: r["component"] for r in update_components(labels, frame(old | added), frame(added)).collect()}
    assert grown == {r["id"]: r["component"] for r in component_labels(frame(old | added)).collect()}


def test_components_after_a_load_equal_a_full_run(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    assert_same_rows(graph_jobs.components_after_load(spark, source).toPandas(), graph_jobs.graph_components(spark, source).toPandas())


def test_offices_belong_to_the_institution_asked_for(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    company = jobs.company_vertices(spark, source).orderBy("num_cnpj").first()
    roots = jobs.case_link_edges(spark, source, root_key=company["num_cnpj"]).where("edge_table = 'orgao_raiz'")
    usual = jobs.case_link_edges(spark, source).where("edge_table = 'orgao_raiz'")
    assert {r["dst"] for r in roots.collect()} == {company["uuid"]} != {r["dst"] for r in usual.collect()}
