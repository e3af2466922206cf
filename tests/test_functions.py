import hashlib

from pyspark.sql import functions as F

from linkgraph.functions import (content_id, fill_blank, fold_upper, packed_id, pad_key, person_key,
                                 plausible_birth, unpacked_id)


def _sha(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def test_compat_id_deletes_non_ascii_and_treats_null_as_empty(spark):
    df = spark.createDataFrame([("JOÃO", None, "12"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(content_id(df, ["a", "b", "c"])).collect()]
    assert got == [_sha("JOO12"), _sha("")]
    assert got[0] == "00ed2c132c66951f033e2ce3680021cffd99c77d"
    assert got[1] == "da39a3ee5e6b4b0d3255bfef95601890afd80709"


def test_compat_ids_collide_where_safe_ids_do_not(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("", None), (None, "")], "a string, b string")
    compat = [r[0] for r in df.select(content_id(df, ["a", "b"])).collect()]
    safe = [r[0] for r in df.select(content_id(df, ["a", "b"], mode="safe", namespace="t")).collect()]
    assert compat[0] == compat[1] and compat[2] == compat[3]
    assert len(set(safe)) == 4


def test_ids_render_timestamps_and_numbers(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2020-02-29 07:08:09' AS t, 42 AS i, CAST(7 AS BIGINT) AS l")
    got = df.select(content_id(df, ["t", "i", "l"])).first()[0]
    assert got == _sha("2020-02-29 07:08:0942" + "7")


def test_fold_upper_pad_and_person_key(spark):
    df = spark.createDataFrame([("João", "42", "00000000000042"), ("MÜLLER", "", "12300000000042"),
                                ("ñandú", "123456789012", None)], "n string, k string, m string")
    rows = df.select(fold_upper(F.col("n")), pad_key(F.col("k")), person_key(F.col("m"))).collect()
    assert [r[0] for r in rows] == ["JOAO", "MULLER", "NANDU"]
    assert [r[1] for r in rows] == ["00000000042", "00000000000", "12345678901"]
    assert [r[2] for r in rows] == ["00000000042", "00000000042", None]
    strict = df.select(person_key(F.col("m"), prefix="000")).collect()
    assert [r[0] for r in strict] == ["00000000042", None, None]


def test_plausible_birth_excludes_both_limits(spark):
    df = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'1800-01-01', TIMESTAMP_NTZ'1800-01-02',"
                   " TIMESTAMP_NTZ'2018-12-31', TIMESTAMP_NTZ'2019-01-01', NULL)) AS b")
    kept = [r[0].year for r in df.where(plausible_birth(F.col("b"))).collect()]
    assert kept == [1800, 2018]


def test_fill_blank_only_replaces_exact_empty(spark):
    df = spark.createDataFrame([("", "X"), (None, "X"), ("  ", "X"), ("A", "X")], "n string, f string")
    assert [r[0] for r in df.select(fill_blank(F.col("n"), F.col("f"))).collect()] == ["X", None, "  ", "A"]


def test_packed_ids_come_back_as_they_were_and_halve_digests(spark):
    ids = ["0a" * 20, "0A" * 20, "abc", "", "ação", "12", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id(F.col("id")))
    rows = df.select("id", unpacked_id(F.col("packed")).alias("back"), F.octet_length("packed").alias("n")).collect()
    assert [r.back for r in rows] == ids
    assert [r.n for r in rows] == [21, 41, 4, 1, 7, 2, None]
