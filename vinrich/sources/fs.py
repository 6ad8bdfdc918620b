"""Small file-system questions answered through the Hadoop FileSystem of the session.

Going through Hadoop keeps the answers right for HDFS and object stores as well as local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete_dataset(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose write job committed (a _SUCCESS marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme and authority added), for comparisons."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p))


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each file at any depth under ``path``, without files named with a leading '.' or '_'."""
    fs, p = _fs_path(spark, path)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            if status.getPath().getName()[0] not in "._":
                found.append(status.getLen())
    return found


def source_folders(df: DataFrame) -> list[str]:
    """The paths that the file scans in the plan of ``df`` were opened with."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [str(roots.apply(k)) for k in range(roots.size())]
    return found
