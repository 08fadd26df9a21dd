"""File sources with declared schemas.

Each reader adds ``source_file`` (the path below the root's parent folder,
e.g. ``email_events/2024/02/01/07/x.jsonl``) and ``file_modified_at`` from the
scan's file metadata, so jobs can trace, quarantine and skip files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.paths import day_folder
from lakeshape.schemas import EVENT_SCHEMA, ORDER_DOC_SCHEMA
from lakeshape.session import staged

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
# Splits whose line counts are sent to every task, some 200 bytes each; with more of them they are joined by a shuffle.
MOST_BROADCAST_SPLITS = 1_000_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as scans report it."""
    fs, p = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a glob counts if it matches anything)."""
    fs, p = _hadoop_path(spark, path)
    if any(ch in path for ch in "*?[{"):
        found = fs.globStatus(p)
        return found is not None and len(found) > 0
    return fs.exists(p)


def relative_source_file(spark: SparkSession, root: str, path: Column) -> Column:
    """A scanned file's path below the parent folder of ``root`` (``email_events/2024/...``)."""
    parent = qualified(spark, root).rstrip("/").rsplit("/", 1)[0] + "/"
    return F.when(path.startswith(parent), F.substring(path, len(parent) + 1, 1 << 30)).otherwise(path)


def _with_file_columns(df: DataFrame, spark: SparkSession, root: str,
                       path_column: str = "_metadata.file_path") -> DataFrame:
    """Add ``source_file``: the file's path below the parent folder of ``root``."""
    return df.withColumn("source_file", relative_source_file(spark, root, F.col(path_column)))


def _json_schema_with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])


def read_numbered_lines(spark: SparkSession, paths, root: str, recursive: bool = False) -> DataFrame:
    """Every line of the files at ``paths`` with ``source_file``, ``line_no`` and ``file_modified_at``.

    Files are read by Spark's splittable text source, so a large file is
    spread over many tasks.  A first pass counts the lines of every split; a
    line's number is then its place in its split plus the lines of the file's
    earlier splits.  The counts are a small table, so the text of the lines does
    not move between tasks.
    """
    # Both passes must cut the files alike, also where executors join in between.
    if spark.conf.get(_MIN_SPLITS, None) is None:
        spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.monotonically_increasing_id().alias("_row"))
    splits = raw.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = staged(splits.select("_path", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1)
                                  .alias("_shift")), "line-counts")
    small = splits.count() <= MOST_BROADCAST_SPLITS
    numbered = raw.join(F.broadcast(splits) if small else splits, ["_path", "_split"])
    numbered = numbered.withColumn("line_no", (F.col("_row") + F.col("_shift")).cast("bigint"))
    return _with_file_columns(numbered, spark, root, path_column="_path").select(
        "source_file", "line_no", F.regexp_replace("line", "\r$", "").alias("line"), "file_modified_at")


def read_lines(spark: SparkSession, paths, root: str, recursive: bool = False) -> DataFrame:
    """The lines of :func:`read_numbered_lines` with a null ``line_no``, from one scan without a shuffle."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(paths).select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"))
    return _with_file_columns(raw, spark, root, path_column="_path").select(
        "source_file", F.lit(None).cast("bigint").alias("line_no"), "line", "file_modified_at")


def read_json_lines(spark: SparkSession, paths, schema: T.StructType, root: str,
                    recursive: bool = False, numbered: bool = True) -> DataFrame:
    """JSON Lines files with a declared schema, one row per non-blank line.

    A line that does not parse keeps every declared column null and its raw
    text in ``_corrupt_record``, so a bad line never fails the job and can be
    quarantined later.  Numbering the lines costs a second scan and a join;
    without ``numbered`` their ``line_no`` is null.
    """
    read = read_numbered_lines if numbered else read_lines
    lines = read(spark, paths, root, recursive).where(F.trim("line") != "")
    parsed = F.from_json("line", _json_schema_with_corrupt(schema),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    out = lines.select("source_file", "line_no", "file_modified_at", parsed.alias("_doc"))
    return out.select(*[F.col(f"_doc.{n}").alias(n) for n in schema.fieldNames()],
                      "source_file", "line_no", "file_modified_at", F.col("_doc._corrupt_record").alias("_corrupt_record"))


def read_columnar(spark: SparkSession, paths, schema: T.StructType, root: str, fmt: str = "parquet",
                  recursive: bool = False) -> DataFrame:
    """Parquet or ORC files with a declared schema, in the same shape as the JSON readers.

    Columnar files are scanned vectorized with pushdown; ``line_no`` is the
    row's 1-based position in its file and ``_corrupt_record`` is null.
    """
    reader = spark.read.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.format(fmt).load(paths)
    df = df.select("*", F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_modification_time").alias("file_modified_at"),
                   (F.col("_metadata.row_index") + 1).cast("bigint").alias("line_no"))
    df = _with_file_columns(df, spark, root, path_column="_path")
    return df.select(*schema.fieldNames(), "source_file", "line_no", "file_modified_at",
                     F.lit(None).cast("string").alias("_corrupt_record"))


def read_event_tree(spark: SparkSession, root: str, fmt: str = "json", numbered: bool = True) -> DataFrame:
    """All event lines of files exactly four folders below ``root``.

    ``fmt`` is ``json`` (``.jsonl`` files) or a columnar format (``parquet``,
    ``orc``; files with that extension).  The glob selects the files, so
    ``.json`` and ``.jsonl.tmp`` files and files one folder too high are never
    opened.  JSON lines are read in one scan if they need not be ``numbered``.
    """
    ext = "jsonl" if fmt == "json" else fmt
    glob = f"{root.rstrip('/')}/*/*/*/*/*.{ext}"
    if fmt == "json":
        return _event_columns(read_json_lines(spark, glob, EVENT_SCHEMA, root, numbered=numbered))
    return _event_columns(read_columnar(spark, glob, EVENT_SCHEMA, root, fmt))


def _event_columns(df: DataFrame) -> DataFrame:
    return df.select(*EVENT_SCHEMA.fieldNames(), "source_file", "line_no", "file_modified_at",
                     "_corrupt_record")


def read_event_day(spark: SparkSession, root: str, day: dt.date, allow_missing: bool = False,
                   numbered: bool = True) -> DataFrame:
    """Event lines of one arrival day's folder, ``<root>/YYYY/MM/DD/*/*.jsonl``.

    A missing day folder is an error unless ``allow_missing``; then the
    result is empty.  Lines are read in one scan if they need not be
    ``numbered``.
    """
    folder = day_folder(root, day)
    glob = f"{folder}/*/*.jsonl"
    if not path_exists(spark, glob):
        if not allow_missing:
            raise FileNotFoundError(f"no event files for {day.isoformat()} under {folder}")
        return _no_events(spark)
    return _event_columns(read_json_lines(spark, glob, EVENT_SCHEMA, root, numbered=numbered))


def read_event_days(spark: SparkSession, root: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Event lines, not numbered, of the day folders from ``first_day`` to ``last_day``; days without files give none."""
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    globs = [g for g in (f"{day_folder(root, day)}/*/*.jsonl" for day in days) if path_exists(spark, g)]
    if not globs:
        return _no_events(spark)
    return _event_columns(read_json_lines(spark, globs, EVENT_SCHEMA, root, numbered=False))


def _no_events(spark: SparkSession) -> DataFrame:
    empty = spark.createDataFrame([], _json_schema_with_corrupt(EVENT_SCHEMA))
    return _event_columns(empty.withColumns({
        "source_file": F.lit(None).cast("string"),
        "line_no": F.lit(None).cast("bigint"),
        "file_modified_at": F.lit(None).cast("timestamp")}))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``source_file`` of every file at any depth below ``root``; no contents are read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return _with_file_columns(found.select("path", "_metadata.file_path"), spark, root, "file_path").drop("file_path")


def read_order_docs(spark: SparkSession, root: str, fmt: str = "json", numbered: bool = True,
                    paths: list[str] | None = None) -> DataFrame:
    """Order documents from files at any depth below ``root``.

    ``fmt`` is ``json`` (one document per line) or a columnar format
    (``parquet``, ``orc``), which keeps nested pruning and vectorized reads.
    JSON lines are read in one scan if they need not be ``numbered``.  With
    ``paths`` only those of the files are read.
    """
    if fmt == "json":
        return read_json_lines(spark, paths or root, ORDER_DOC_SCHEMA, root, recursive=True, numbered=numbered)
    return read_columnar(spark, paths or root, ORDER_DOC_SCHEMA, root, fmt, recursive=True)


def read_csv_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Physical lines of every file at any depth below ``root`` (or only of those at ``paths``), with line numbers.

    CSV records can span lines (a quoted field may hold a line break), and a
    record's identity is its file and first line number, so CSV is read as
    numbered text lines and assembled into records by
    :func:`lakeshape.operators.records.csv_records`.
    """
    return read_numbered_lines(spark, paths or root, root, recursive=True)
