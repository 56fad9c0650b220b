"""Drop lines that many documents share, with DataFrame functions only.

Lines are hashed and range-partitioned by their hash, then by document, newest first. In that order
the first document of a hash is the one that keeps its lines, and the documents after it lose theirs
if enough of them hold the line. A line that a large share of all documents hold spans many
partitions: each of these counts its own documents, and the counts are added up per hash.

The result holds no text. Which lines stay is a bitmap per document, compressed to its runs of ones;
``kept_text`` applies it.

Defined results: a null or empty text is one empty line. Rows that repeat a doc_id count as one document,
and each is cut by its own text. A null doc_id counts as one document, older than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifetable.session import checkpoint_dir

MIN_CHARS = 40  # code points; shorter lines always stay
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\x0c\r"
RUN = "array<struct<first: int, lines: int>>"


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without blanks around it and with A-Z in lower case, as lines are compared."""
    bare = F.btrim(line, F.lit(BLANKS))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is the faster one, but also changes letters beyond ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, upper, upper.lower()))


def _hash128(*cols: Column | str) -> Column:
    """Two independent 64-bit hashes, as one would collide somewhere in a large corpus."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def _dropped_lines(rows: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(row, place) of every line that its document loses; ``rows`` has doc_id, row and text."""
    lines = rows.select("doc_id", "row", F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
    keys = lines.select("doc_id", "row", "place", line_key(F.col("line")).alias("key")).filter(F.char_length("key") >= min_chars)
    newest_first = F.col("doc_id").desc_nulls_last()
    hashed = keys.select(_hash128("key").alias("line"), "doc_id", "row", "place")
    # All lines of one hash and document meet in one partition; a hash may span several.
    ranged = hashed.repartitionByRange("line", newest_first).sortWithinPartitions("line", newest_first, "place")
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint()

    within = Window.partitionBy("part", "line").orderBy(newest_first, "place")
    opens = (F.row_number().over(within) == 1) | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(within))
    streamed = ranged.withColumn("opens", opens.cast("int"))
    counted = streamed.groupBy("part", "line").agg(F.sum("opens").alias("documents"), F.max("doc_id").alias("newest"))
    whole = Window.partitionBy("line")  # one row per partition that the hash spans
    shared = counted.select("part", "line", F.sum("documents").over(whole).alias("documents"), F.max("newest").over(whole).alias("newest"))
    shared = shared.filter(F.col("documents") >= min_documents).drop("documents")
    return ranged.join(shared, ["part", "line"]).filter(~F.col("doc_id").eqNullSafe(F.col("newest"))).select("row", "place")


def _kept_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of lines that stay, from the ascending places of those that go."""
    starts = F.filter(dropped, lambda p, i: (i == 0) | (F.get(dropped, i - 1) != p - 1))
    ends = F.filter(dropped, lambda p, i: (i == F.size(dropped) - 1) | (F.get(dropped, i + 1) != p + 1))
    after = F.concat(F.array(F.lit(0)), F.transform(ends, lambda p: p + 1))
    runs = F.zip_with(after, F.concat(starts, F.array(n_lines)), lambda a, b: F.struct(a.alias("first"), (b - a).alias("lines")))
    return F.filter(runs, lambda r: r["lines"] > 0).cast(RUN)


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _hash128("doc_id", "text").alias("row"), "text")


def _bitmaps(rows: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(row, dropped): ascending places of dropped lines, for rows that lose any."""
    checkpoint_dir(rows.sparkSession)
    return _dropped_lines(rows, min_chars, min_documents).groupBy("row").agg(F.array_sort(F.collect_set("place")).alias("dropped"))


def _kept(rows: DataFrame, bitmaps: DataFrame, *columns: str) -> DataFrame:
    n_lines = F.size(split_lines(F.col("text")))
    sized = rows.select("row", "doc_id", n_lines.alias("n_lines"), *columns)
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    return sized.join(bitmaps, "row", "left").select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.size(dropped).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.array(F.struct(F.lit(0).alias("first"), F.col("n_lines").alias("lines")))).otherwise(_kept_runs(F.col("dropped"), F.col("n_lines"))).cast(RUN).alias("keep"),
        *columns,
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, keep) per document; ``keep`` lists the runs of lines that stay, from 0.

    A line of ``min_chars`` or more that ``min_documents`` or more documents hold stays only in the one
    with the largest doc_id. No text leaves the first scan.
    """
    rows = _with_row(docs)
    return _kept(rows, _bitmaps(rows, min_chars, min_documents))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that ``keep`` lists, joined by line breaks."""

    def joined(lines: Column) -> Column:
        return F.array_join(F.flatten(F.transform(keep, lambda r: F.slice(lines, r["first"] + 1, r["lines"]))), "\n")

    return F.get(F.transform(F.array(split_lines(text)), joined), F.lit(0))  # one split, not one per run


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, keep, text): ``keep_bitmaps`` applied to the texts."""
    rows = _with_row(docs)
    kept = _kept(rows, _bitmaps(rows, min_chars, min_documents), "text")
    # Most documents lose nothing, and their text needs no cutting.
    whole = F.coalesce("text", F.lit(""))
    return kept.withColumn("text", F.when(F.col("n_dropped") == 0, whole).otherwise(kept_text(F.col("text"), F.col("keep"))))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them go, and the SHA-256 of the text that stays."""
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "keep")
