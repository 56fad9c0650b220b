"""Publish written files and folders in one step.

Data is written beside its target and then renamed, so whoever reads the target finds the old state or the
new one, also if the writer stops half way. Leftovers of a stopped writer have names of their own and are
never read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, fs = _path(spark, path)
    return fs.exists(target)


def aside(path: str) -> str:
    """A new name beside ``path`` for what is being written; Spark skips it when it reads the folder."""
    folder, name = os.path.split(path.rstrip("/"))
    return f"{folder}/_writing-{name}-{os.urandom(4).hex()}"


def replace_file(spark: SparkSession, written: str, path: str) -> None:
    """Make the file ``written`` the one at ``path``, in place of any that is there."""
    source, fs = _path(spark, written)
    target, _ = _path(spark, path)
    # Local file systems replace the target at once; others refuse and need to be told.
    if not fs.rename(source, target):
        jvm = spark.sparkContext._jvm
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        how = spark.sparkContext._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, how)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Replace the file at ``path`` by one that holds ``text``."""
    written = aside(path)
    target, fs = _path(spark, written)
    out = fs.create(target)
    out.write(bytearray(text, "utf-8"))
    out.close()
    replace_file(spark, written, path)


def write_csv_file(table: DataFrame, path: str) -> None:
    """Write a small table as one CSV file with a header at exactly ``path``, in place of any that is there."""
    spark, parts = table.sparkSession, aside(path)
    table.coalesce(1).write.option("header", True).csv(parts)
    folder, fs = _path(spark, parts)
    written = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    replace_file(spark, written.toString(), path)
    fs.delete(folder, True)


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds anything but what a stopped writer left."""
    path, fs = _path(spark, folder)
    return fs.exists(path) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(path))


def publish(table: DataFrame, path: str, *partitions: str, fmt: str = "parquet", **options) -> bool:
    """Write ``table`` at ``path`` unless something was published there; tells whether it was written."""
    spark = table.sparkSession
    if exists(spark, path):
        return False
    written = aside(path)
    table.write.partitionBy(*partitions).options(**options).format(fmt).save(written)
    source, fs = _path(spark, written)
    if exists(spark, path) or not fs.rename(source, _path(spark, path)[0]):  # another writer was faster
        fs.delete(source, True)
        return False
    return True
