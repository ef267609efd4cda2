"""Listing of table folders through the Hadoop file system of the session."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def completed_at(spark: SparkSession, path: str) -> int:
    """When the table at ``path`` was last written whole, in milliseconds; 0 if it never was.

    A write that stopped half-way leaves no ``_SUCCESS`` mark, so its folder does not count as a table.
    A source file, which has no such mark, counts from its own time.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    mark = jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
    if fs.exists(mark):
        return fs.getFileStatus(mark).getModificationTime()
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) and fs.getFileStatus(p).isFile() else 0


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the child folders named ``<prefix>=n``, sorted."""
    pat = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    return sorted(int(m.group(1)) for n in child_names(spark, path) if (m := pat.match(n)))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see whole or not at all."""
    part, fs = _file_system(spark, f"{path}.part")
    out = fs.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, _file_system(spark, path)[0]):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None when it does not exist."""
    p, fs = _file_system(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def source_files(spark: SparkSession, paths: list[str]) -> list[list]:
    """Every file at or under ``paths``, in order, with its size and time; an absent path has none."""
    found = []
    for path in paths:
        p, fs = _file_system(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            own = []
            while files.hasNext():
                status = files.next()
                own.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
            found += sorted(own)
    return found


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    p, fs = _file_system(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def arrivals(folder: str, glob: str) -> str:
    """The pattern of the files and folders in ``folder`` that match ``glob``, for a stream to watch.

    A plain name is put in braces: streams take a path without a pattern for a folder, never for a file.
    """
    return f"{folder}/{glob if any(c in glob for c in '*?[{') else '{' + glob + '}'}"
