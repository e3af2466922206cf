"""Edge rules and whole-graph jobs compared with SQL written from their definitions."""

import pytest
from pyspark.sql import functions as F

from linkgraph.plans import graph_jobs, jobs


def _no_id(job):
    def run(spark, src):
        df = job(spark, src)
        ids = df.select("id")
        assert ids.distinct().count() == ids.count(), "edge IDs must differ between rows"
        return df.drop("id")
    return run


def _summary_rows(spark, src):
    return graph_jobs.graph_summary(spark, src).drop("ids")


CASES = {
    "partner_edge_rows": _no_id(jobs.partner_edges),
    "vehicle_fine_edge_rows": _no_id(jobs.vehicle_fine_edges),
    "case_link_edge_rows": _no_id(jobs.case_link_edges),
    "father_edges": _no_id(jobs.father_edges),
    "employment_edge_rows": jobs.employment_edges,
    "vertex_degrees": graph_jobs.vertex_degrees,
    "deduplicated_vertices": graph_jobs.dedupe_vertices,
    "graph_table_rows": _summary_rows,
    "flag_spread": graph_jobs.propagate_sensitive_flag,
    "flagged_ids": graph_jobs.flagged_ids,
    "sensitive_neighbourhood": graph_jobs.sensitive_neighbourhood,
    "sibling_candidates": graph_jobs.sibling_candidates,
    "grandparent_candidates": graph_jobs.grandparent_candidates,
    "case_linked_persons": graph_jobs.case_linked_persons,
}


def test_graph_summary_ids_count_distinct_ids(spark, sf001):
    s = graph_jobs.graph_summary(spark, sf001)
    g = graph_jobs.assemble_graph(spark, sf001)
    expected = g.groupBy("element", "source_table", "label").agg(F.countDistinct("id").alias("ids"))
    assert s.join(expected, ["element", "source_table", "label", "ids"], "left_anti").count() == 0
