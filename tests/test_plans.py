"""Plan shape of the pipeline: no cartesian or nested-loop joins and no Python evaluation."""

import pytest

from linkgraph.plans.graph import EDGE_TABLES, new_workspace

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
TABLES = ("staged_case_parties", "staged_legal_cases", "pessoa_fisica_base", "case_person_links") + EDGE_TABLES


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return new_workspace(spark, sf001)


@pytest.mark.parametrize("name", TABLES)
def test_plan_has_only_equi_joins_and_native_expressions(ws, name):
    plan = ws.builders[name](ws)._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BAD if b in plan]


def test_scans_prune_columns_and_push_filters(ws):
    plan = ws.builders["staged_civil_registry"](ws)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(base,DETRAN)" in plan
    cards = ws.builders["pessoa_mae"](ws)._jdf.queryExecution().executedPlan().toString()
    assert "num_titulo_eleitor" not in cards
