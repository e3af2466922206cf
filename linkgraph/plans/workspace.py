"""A workspace: named tables materialised once as Parquet under one folder.

Each table has a builder that may read other tables of the same workspace.
Asking for a table reads it if a complete copy made from the present source
files exists, and otherwise builds, writes and reads it.  Reading back the written
copy cuts the lineage, so a lost executor recomputes from Parquet rather than
from the raw sources, and a stopped run resumes where it stopped: finished
tables are never rebuilt or appended twice.  When the source files have changed,
every table is replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkgraph.sources.files import path_exists, read_text, source_fingerprint, write_text
from linkgraph.sources.tables import CATALOG_PREFIX

Builder = Callable[["Workspace"], DataFrame]


class Workspace:
    """Tables of one pipeline run over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str,
                 builders: dict[str, Builder], params: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.builders = builders
        self.params = dict(params or {})
        # Catalog tables may change without a trace, so what is built from them serves one workspace only.
        in_catalog = source_dir.startswith(CATALOG_PREFIX)
        self.version = uuid.uuid4().hex if in_catalog else source_fingerprint(spark, source_dir)
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        """Whether ``name`` was completely written from the present source files."""
        marker = self._marker(name)
        return path_exists(self.spark, marker) and read_text(self.spark, marker).strip() == self.version

    def mark_done(self, name: str) -> None:
        write_text(self.spark, self._marker(name), self.version + "\n")

    def _marker(self, name: str) -> str:
        return f"{self.root}/_made_from/{name}"

    def table(self, name: str) -> DataFrame:
        """The materialised table ``name``, built first if needed."""
        if name in self._frames:
            return self._frames[name]
        if not self.done(name):
            df = self.builders[name](self)
            df.write.mode("overwrite").parquet(self.path(name), compression="zstd")
            self.mark_done(name)
        frame = self.spark.read.parquet(self.path(name))
        self._frames[name] = frame
        return frame
