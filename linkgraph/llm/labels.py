"""Drawing a bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.joins import bounded_broadcast


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(text, y)`` of about ``rows`` documents, up to half of them with each label (0 or 1).

    A hash of the identifier chooses them, so the sample is the same on every
    run.  Rows without a label are left out; a NULL text stays, as an empty one.
    """
    known = labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("y")).where("y IN (0, 1)")
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col("y") == value, F.lit(min(1.0, rows / 2 / size))).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003)
    return (docs.select(F.col(id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(bounded_broadcast(drawn), "_id").select("text", "y"))
