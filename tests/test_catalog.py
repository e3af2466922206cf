import uuid
from linkgraph.plans import catalog, jobs
from linkgraph.sources import RAW_SCHEMAS, read_table
from linkgraph.sources.tables import REPEATS, with_content_ids


def test_tables_are_read_and_replaced_by_name(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    raw, built = (f"{name}_{uuid.uuid4().hex[:8]}" for name in ("raw", "built"))
    for database in (raw, built):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    for name in RAW_SCHEMAS:
        spark.catalog.createTable(f"{raw}.{name}", f"{source}/{name}.parquet", "parquet")
    spark.range(3).write.saveAsTable(f"{built}.of_someone_else")
    first = {r["table_name"]: r["rows"] for r in catalog.publish_catalog_tables(spark, raw, built).collect()}
    again = {r["table_name"]: r["rows"] for r in catalog.publish_catalog_tables(spark, raw, built).collect()}
    assert first == again and spark.table(f"{built}.of_someone_else").count() == 3
    assert first["socio_ope"] == jobs.partner_edges(spark, source).where("label = 'SOCIO'").count()
    assert first["pessoa_fisica"] == jobs.merge_persons(spark, source).count()
    assert {t.name for t in spark.catalog.listTables(built)} == {*first, "of_someone_else"}


def test_repeated_rows_of_a_view_keep_keys_of_their_own(spark):
    df = spark.range(2 * REPEATS + 9).selectExpr("IF(id % 9 = 0, id, 1) AS a", "CAST(NULL AS STRING) AS b", "'x' AS c")
    keyed = with_content_ids(df)
    again = with_content_ids(df.repartition(5, "a"))
    assert keyed.select("_rid").distinct().count() == keyed.count() == df.count()
    assert keyed.exceptAll(again).count() == keyed.drop("_rid").exceptAll(df).count() == 0
    swapped = with_content_ids(spark.createDataFrame([("x", None), (None, "x")], "a string, b string"))
    assert len({r["_rid"] for r in swapped.collect()}) == 2


def test_files_in_nested_folders_are_read(spark, data_dir, tmp_path):
    partners = read_table(spark, f"{data_dir}/sf0.001", "partners")
    for part in ("a", "b/c"):
        partners.write.parquet(f"{tmp_path}/partners.parquet/{part}")
    assert read_table(spark, str(tmp_path), "partners", with_row_id=True).select("_rid").distinct().count() == 2 * partners.count()
