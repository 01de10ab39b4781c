"""File listing and small reads through the Hadoop file system of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files matching a glob (or the file itself), sorted."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    found = fs.globStatus(path) or []
    out = []
    for st in found:
        if st.isDirectory():
            out.extend(str(s.getPath().toString()) for s in fs.listStatus(st.getPath()) if s.isFile())
        else:
            out.append(str(st.getPath().toString()))
    return sorted(out)


def first_line(spark: SparkSession, path: str, max_bytes: int = 1 << 20) -> str:
    """The first line of a text file, read from its first bytes only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"), max_bytes)
        line = reader.readLine()
    finally:
        stream.close()
    return line or ""
