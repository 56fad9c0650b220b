"""Typed readers for the four input tables.

Each reader checks the declared schema before anything runs: a missing column or a column whose
type cannot hold the declared one fails the job up front instead of producing wrong numbers later.
Only the declared columns are selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("SAMPLE_ID", T.StringType()),
        T.StructField("DSSTime", T.DoubleType()),
        T.StructField("DSS", T.IntegerType()),
        T.StructField("OSTime", T.DoubleType()),
        T.StructField("OS", T.IntegerType()),
        T.StructField("PFITime", T.DoubleType()),
        T.StructField("PFI", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("lepidic_per", T.DoubleType()),
        T.StructField("acinar_per", T.DoubleType()),
        T.StructField("papillary_per", T.DoubleType()),
        T.StructField("micropapillary_per", T.DoubleType()),
        T.StructField("solid_per", T.DoubleType()),
    ]
)

TILES_SCHEMA = T.StructType(
    [
        T.StructField("tile_id", T.LongType()),
        T.StructField("slide_id", T.StringType()),
        T.StructField("SAMPLE_ID", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("TILs", T.DoubleType()),
        T.StructField("sTILs", T.DoubleType()),
        T.StructField("necro", T.DoubleType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

FOLLOWUPS_SCHEMA = T.StructType(
    [
        T.StructField("SAMPLE_ID", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("time_months", T.DoubleType()),
        T.StructField("event", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SPLIT_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("train", T.StringType()),
        T.StructField("val", T.StringType()),
    ]
)

# Widening that keeps every value exactly (the file may store a narrower type than declared).
_SAFE_WIDENING = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly the declared columns with declared types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
            continue
        allowed = _SAFE_WIDENING.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(have[field.name], allowed):
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all double) columns.

    Spark orders NaN above every number, so ``NaN >= 0.2`` is true; turning NaN into null makes
    comparisons on missing values false, as the grading and cleaning rules expect.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def csv_files_by_header(spark: SparkSession, *paths: str) -> list[tuple[list[str], DataFrame]]:
    """The CSV files under ``paths`` that hold anything, in groups of equal headers, and each group's rows as text.

    All headers are found in one job. Quotes are doubled within quoted cells, which may hold line breaks; these stay
    as they are, unless the file's own lines end in a carriage return and a line feed, when they become line feeds.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line")
    )
    headers = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    found = []
    for r in groups:
        read = spark.read.options(header=True, multiLine=True, escape='"')
        found.append((r["files"], (read if r["header"].endswith("\r") else read.option("lineSep", "\n")).csv(r["files"])))
    return found


def read_csv_by_name(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header each, their columns matched by name and all read as text.

    Spark takes one header for all files of a read, so files are read in groups of equal headers. A
    column that only some files have is null in the others.
    """
    groups = csv_files_by_header(spark, path)
    if not groups:
        return spark.read.csv(path, header=True)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [part for _, part in groups])


def _from_text(raw: DataFrame, schema: T.StructType, name: str, optional: tuple[str, ...] = ()) -> DataFrame:
    """Text columns cast to their declared types; a value that is none of its type fails the job."""
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if unknown := sorted(set(missing) - set(optional)):
        raise SchemaMismatch(f"{name}: " + "; ".join(f"missing column {c}" for c in unknown))
    return raw.select([(F.lit(None) if f.name in missing else F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str, schema: T.StructType, name: str, fmt: str, optional: tuple[str, ...] = ()) -> DataFrame:
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = _from_text(read_csv_by_name(spark, path), schema, name, optional)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema, name)


def read_patients(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The clinical cohort with declared types; NaN doubles become null. Repeats are kept.

    CSV files may lack the pattern shares, which are then null.
    """
    shares = tuple(f.name for f in PATIENTS_SCHEMA.fields if f.name.endswith("_per"))
    return nan_to_null(_read(spark, path, PATIENTS_SCHEMA, "patients", fmt, shares))


def merge_cohort_files(spark: SparkSession, *paths: str) -> tuple[DataFrame, DataFrame]:
    """One clinical table from CSV files that differ in their columns' order, some without pattern shares.

    Returns the cohort, one row per subject, and the files that were rejected (file, missing) as they lack a
    column that every layout must have. Neither the order of files or columns nor a file that is read twice
    changes anything; of a subject's different rows, one with shares counts. Missing cells, NaN and empty
    grades are null, and other text stays as it is.
    """
    shares = [f.name for f in PATIENTS_SCHEMA.fields if f.name.endswith("_per")]
    needed = [f.name for f in PATIENTS_SCHEMA.fields if f.name not in shares]
    parts, rejected = [], []
    for files, part in csv_files_by_header(spark, *paths):
        if missing := [c for c in needed if c not in part.columns]:
            rejected += [(file, missing) for file in files]
        else:
            parts.append(conform(_from_text(part, PATIENTS_SCHEMA, "patients", tuple(shares)), PATIENTS_SCHEMA, "patients"))
    cohort = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], PATIENTS_SCHEMA)
    cohort = nan_to_null(cohort).withColumn("grade", F.when(F.col("grade") != "", F.col("grade"))).distinct()
    fullest = F.max(F.struct(*shares, *[c for c in needed if c != "SAMPLE_ID"])).alias("row")
    merged = cohort.groupBy("SAMPLE_ID").agg(fullest).select("SAMPLE_ID", "row.*").select(*PATIENTS_SCHEMA.names)
    return merged, spark.createDataFrame(rejected, "file string, missing array<string>")


def read_tiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Tile measurements with declared types; NaN measures are kept (audits count them)."""
    return _read(spark, path, TILES_SCHEMA, "tiles", fmt)


def read_followups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The follow-up feed with declared types."""
    return _read(spark, path, FOLLOWUPS_SCHEMA, "followups", fmt)


def read_split_manifest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The wide fold manifest (fold, train, val) as written."""
    return _read(spark, path, SPLIT_MANIFEST_SCHEMA, "split_manifest", fmt)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``{name}.parquet`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A glob that matches table ``name`` alone, be it one file or a folder of files.

    A stream takes a plain path for a folder, and for nothing else; through a glob it reads both.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


class Tables:
    """Lazy access to the four tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def patients(self) -> DataFrame:
        return read_patients(self.spark, table_path(self.data_dir, "patients"))

    def patients_raw(self) -> DataFrame:
        """Patients with NaN kept, for audits that count NaN separately from null."""
        return _read(self.spark, table_path(self.data_dir, "patients"), PATIENTS_SCHEMA, "patients", "parquet")

    def tiles(self) -> DataFrame:
        return read_tiles(self.spark, table_path(self.data_dir, "tiles"))

    def followups(self) -> DataFrame:
        return read_followups(self.spark, table_path(self.data_dir, "followups"))

    def split_manifest(self) -> DataFrame:
        return read_split_manifest(self.spark, table_path(self.data_dir, "split_manifest"))


FOLD_FILE_PATTERN = r"(?:fold=|splits_)(\d+)"  # fold number in a folder name fold=<n> or a file name splits_<n>.csv


def read_fold_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one two-column (train, val) CSV file per fold from ``folder`` in a single scan.

    The fold number comes from each file's path (a ``fold=<n>`` folder or a ``splits_<n>.csv``
    name). Returns the wide (fold, train, val) layout of the manifest table.
    """
    raw = spark.read.option("header", True).option("recursiveFileLookup", True).csv(folder)
    fold = F.regexp_extract(F.col("_metadata.file_path"), FOLD_FILE_PATTERN, 1)
    return raw.select(fold.cast("int").alias("fold"), "train", "val").filter(F.col("fold").isNotNull())
