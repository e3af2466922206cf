"""Small file operations through Hadoop's file system (works for any shared store)."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or header) through Hadoop's file system."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly under ``folder`` (hidden and marker files left out)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            names.append(st.getPath().toString())
    return sorted(names)


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Hash of the names, sizes and modification times of the files in a folder."""
    p, fs = _fs(spark, source_dir)
    items = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        items.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hashlib.sha1(json.dumps(sorted(items)).encode()).hexdigest()[:16]
