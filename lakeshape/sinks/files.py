"""File sinks.

JSON Lines is the interchange format of the lake.  Spark's JSON writer leaves
out null fields, so tables are always read back with their declared schema;
the schema is also stored beside the data as ``_schema.json`` so that an empty
table still states its columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.operators.sampling import uniform_sample


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a marker or a schema) through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of one small file, read through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    source = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Store ``schema`` as ``<path>/_schema.json`` (files starting with ``_`` are not data)."""
    write_text_file(spark, f"{path.rstrip('/')}/_schema.json", json.dumps(schema.jsonValue()))


def write_json(df: DataFrame, path: str, mode: str = "append", partition_by=None,
               dynamic: bool = False, rebalance: bool = True, fmt: str = "json") -> None:
    """Write ``df`` as JSON Lines.

    ``mode`` is ``append`` (existing files are never removed) or
    ``overwrite``.  With ``partition_by``, one folder per value is written
    (nulls in ``__HIVE_DEFAULT_PARTITION__``) and rows are first rebalanced
    on the partition columns, so each folder gets few files instead of one
    per task.  ``dynamic`` replaces only the partitions present in ``df``.
    ``fmt`` switches the same layout to a columnar format (``parquet``).
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df
    if cols and rebalance:
        out = out.hint("rebalance", *cols)
    writer = out.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("compression", "none")
    if mode == "overwrite":
        # Explicit per write, whatever the session default: a full rebuild must
        # not leave stale rows in partitions it no longer produces.
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read a JSON Lines table back with its declared schema.

    Partition columns named in ``schema`` are recovered from ``name=value``
    folder names with the declared type (the null folder gives null).
    Columns come back in ``schema`` order.
    """
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def sample_tap(df: DataFrame, path: str, topk: int = 100, prob: float = 1.0,
               seed: int = 17, mode: str = "errorifexists") -> DataFrame:
    """Write a uniform sample of up to ``topk`` rows of ``df``, each kept with probability ``prob``, to ``path``.

    Every row has the same chance, and how files are split into tasks does not change
    the sample.  Returns ``df`` itself, unchanged, so the tap can sit inside a chain.  The
    cap is the feature: the side folder is a preview for people to look at.
    By default the side folder must be new, so a preview never mixes runs and
    never removes anything.
    """
    uniform_sample(df, topk, seed, fraction=prob).write.mode(mode).json(path)
    return df


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (null a value of its own)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
