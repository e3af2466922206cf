"""Join helpers."""

from linkgraph.operators.joins import likely_matches


def test_likely_matches_keep_every_row_with_a_key_once(spark):
    rows = [("a", "b"), ("b", "a"), ("a", "a"), ("c", None), (None, "a"), ("c", "d")]
    df = spark.createDataFrame(rows, "src string, dst string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "id string").where("id IS NOT NULL")
    assert sorted(map(str, map(tuple, likely_matches(df, ["src", "dst"], keys).collect()))) == sorted(
        map(str, [r for r in rows if "a" in r]))
    assert likely_matches(df, ["src"], keys, max_keys=0).count() == len(rows)
