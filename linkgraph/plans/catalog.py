"""The build between catalog databases: raw tables by name in, every result by name out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.plans.graph import EDGE_TABLES, VERTEX_TABLES, new_workspace
from linkgraph.plans.persons import PERSON_COLUMNS
from linkgraph.plans.staging import STAGED_TABLES
from linkgraph.plans.vessels import vessel_tables
from linkgraph.sources.tables import CATALOG_PREFIX


def publish_catalog_tables(spark: SparkSession, raw_database: str, target_database: str) -> DataFrame:
    """Build from the tables of ``raw_database`` and save every result in ``target_database``.

    Saves staged tables (``staged_*``), merged persons (``pessoa_fisica``), vertex
    tables (``*_opv``) and edge tables (``*_ope``), replacing those of an earlier
    run and leaving all other tables alone.  Returns ``(table_name, rows)`` as read
    back by name.
    """
    ws = new_workspace(spark, f"{CATALOG_PREFIX}{raw_database}", "catalog")
    results = {f"staged_{t.name}": ws.table(f"staged_{t.name}") for t in STAGED_TABLES}
    results["pessoa_fisica"] = ws.table("pessoa_fisica_base").select(*PERSON_COLUMNS)
    vessel_vertices, vessel_edges = vessel_tables(ws)
    results["staged_vessels"] = ws.table("staged_vessels")
    results |= {f"{n}_opv": df for n, df in ({n: ws.table(n) for n in VERTEX_TABLES} | vessel_vertices).items()}
    results |= {f"{n}_ope": df for n, df in ({n: ws.table(n) for n in EDGE_TABLES if n != "socio"} | vessel_edges).items()}
    for name, df in results.items():
        df.drop("_rid").write.mode("overwrite").saveAsTable(f"{target_database}.{name}")
    stakes = ws.builders["_partners"](ws)
    stakes["socio_person"].write.mode("overwrite").saveAsTable(f"{target_database}.socio_ope")
    stakes["socio_company"].write.mode("append").saveAsTable(f"{target_database}.socio_ope")
    rows = [(name, spark.table(f"{target_database}.{name}").count()) for name in [*results, "socio_ope"]]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
