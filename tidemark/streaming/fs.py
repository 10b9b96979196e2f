"""Small Hadoop-filesystem helpers for per-batch folders (works for local, HDFS and object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, root: str, prefix: str = "batch=") -> list[int]:
    """Batch ids of the sub-folders ``<root>/batch=<id>`` whose write completed (``_SUCCESS``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(prefix))


def batch_path(root: str, batch_id: int, prefix: str = "batch=") -> str:
    return f"{root.rstrip('/')}/{prefix}{batch_id:010d}"


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote (callers pass only their own per-batch folders)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
