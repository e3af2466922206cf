"""Make this package importable in executor Python workers.

Jobs that run Python on executors (pandas UDFs, per-partition sinks) call
:func:`ship_package` first.  When the package is already installed on the
workers this is harmless; otherwise the package is zipped into the shared
folder once per application and added with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.dirname(pkg_dir)
    handle, path = tempfile.mkstemp(prefix="linkgraph-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
