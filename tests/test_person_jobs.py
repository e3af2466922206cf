"""Person records and case ties compared with SQL written from their definitions."""

import pytest

from linkgraph.plans import graph_jobs, oracles, person_jobs
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_person_records_match_sql(spark, data_dir, sf):
    src = f"{data_dir}/{sf}"
    con = duck(src)
    con.register("person_clusters", graph_jobs.person_entity_clusters(spark, src).toPandas())
    got = person_jobs.resolved_person_records(spark, src).toPandas()
    assert_same_rows(got, con.execute(oracles.sql("consolidated_persons")).df())
    for keys in ("tax_ids", "card_numbers", "party_keys"):
        assert all(list(k) == sorted(set(k)) for k in got[keys])
