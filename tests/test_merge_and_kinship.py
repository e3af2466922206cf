import pytest
from linkgraph.plans import jobs, oracles
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_persons_matches_sql(spark, data_dir, sf):
    src = f"{data_dir}/{sf}"
    expected = duck(src).execute(oracles.sql("merged_persons")).df()
    got = jobs.merge_persons(spark, src).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected)
