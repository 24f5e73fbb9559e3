"""Small file-system helpers over the Hadoop FileSystem API of the session, so
they work for any path scheme the cluster supports (hdfs, s3a, file, ...)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its _SUCCESS marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a path's size and modification time, for naming tables
    derived from it."""
    fs, p = _fs_path(spark, path)
    st = fs.getContentSummary(p)
    mt = fs.getFileStatus(p).getModificationTime()
    raw = f"{fs.makeQualified(p).toString()}|{st.getLength()}|{st.getFileCount()}|{mt}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Only for staged copies that the calling job wrote in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, in name order ([] when absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
