"""Intermediate tables written to the shared folder and read back.

Reading a written table back cuts the lineage: a lost executor costs a re-read,
not a recomputation.  It also gives the planner the table's true size.  A
checkpointed frame keeps the size *estimate* of the plan that made it, and in a
loop of joins those estimates multiply round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.sources.files import delete_folder
from linkgraph.sources.tables import new_run_dir


class ScratchTables:
    """Tables of one run of a job, in a folder of its own below the shared root."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a frame that reads the written copy."""
        path = f"{self.root}/t{len(self._made)}"
        df.write.parquet(path, compression="zstd")
        frame = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(frame)] = (frame, path)
        return frame

    def path(self, frame: DataFrame) -> str:
        """Where the written copy behind ``frame`` lies."""
        return self._made[id(frame)][1]

    def release(self, *frames: DataFrame) -> None:
        """Delete the written copies behind ``frames``, which :meth:`save` returned and nothing reads any more."""
        for frame in frames:
            delete_folder(self.spark, self.path(frame))
