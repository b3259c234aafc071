"""The landing folder: one row per landed raw file.

A landed-files table has the columns file_path, source, file_format,
landed_at, n_bytes and body. It can be a stored table or a live folder
listing (``spark.read.format("binaryFile")``), so every reader works the same
on both.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCES = ("orders", "customers", "products")


def landed_files_from_folder(spark: SparkSession, folder: str, source: str,
                             file_format: str, glob: str = "*") -> DataFrame:
    """List a landing folder as a landed-files table, subfolders and zero-byte files included.

    Spark's binaryFile source reads no rows from files without content, but its
    listing names them, so they are added from there, without a landing time.
    Like every Spark reader it passes over names that start with a dot or underscore.
    """
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true").load(folder))
    files = listed.select(F.col("path").alias("file_path"), F.col("length").alias("n_bytes"),
                          F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), F.col("content").alias("body"))
    names = [(re.sub("^file:/+", "file:/", unquote(name)),) for name in listed.inputFiles()]
    empty = (spark.createDataFrame(names, "file_path string").join(files.select("file_path"), "file_path", "left_anti")
             .select("file_path", F.lit(0).cast("bigint").alias("n_bytes"), F.lit(b"").alias("body")))
    return files.unionByName(empty, allowMissingColumns=True).select(
        "file_path", F.lit(source).alias("source"), F.lit(file_format).alias("file_format"), "landed_at", "n_bytes", "body")


def of_source(files: DataFrame, source: str) -> DataFrame:
    return files.where(F.col("source") == source)


def _sources(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SOURCES], "source string")


def input_manifest(files: DataFrame) -> DataFrame:
    """Per source: present, file count, zero-byte files and total bytes; listing only."""
    listing = files.select("source", "n_bytes")
    per = (listing.groupBy("source")
           .agg(F.count(F.lit(1)).alias("n_files"),
                F.count_if(F.col("n_bytes") == 0).alias("n_empty_files"),
                F.sum("n_bytes").alias("n_bytes")))
    out = _sources(files.sparkSession).join(per, "source", "left")
    return out.select(
        "source",
        (F.coalesce("n_files", F.lit(0)) > 0).alias("present"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_empty_files", F.lit(0)).cast("bigint").alias("n_empty_files"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"))


def dedupe_resent_files(files: DataFrame) -> DataFrame:
    """Files repeating an earlier file of the same source byte for byte.

    Bodies are grouped by a SHA-256 digest plus their length; the original of
    each group is the earliest landed file (then the smallest path), found by
    a partial aggregation so a large group never lands in one task whole.
    """
    keyed = files.select("file_path", "source", "landed_at", "n_bytes",
                         F.sha2("body", 256).alias("digest"))
    originals = (keyed.groupBy("source", "digest", "n_bytes")
                 .agg(F.min_by("file_path", F.struct("landed_at", "file_path")).alias("original_path"),
                      F.count(F.lit(1)).alias("n")))
    return (keyed.join(originals.where(F.col("n") > 1), ["source", "digest", "n_bytes"])
            .where(F.col("file_path") != F.col("original_path"))
            .select("file_path", "source", "landed_at", "original_path"))


def without_resent(files: DataFrame) -> DataFrame:
    """The landed files but for those that repeat an earlier file of their source."""
    return files.join(dedupe_resent_files(files).select("file_path"), "file_path", "left_anti")


DEDUPE_RESENT_FILES_SQL = """WITH k AS (
  SELECT file_path, source, landed_at, sha256(body) AS digest, n_bytes FROM landed_files
), o AS (
  SELECT source, digest, n_bytes, arg_min(file_path, (landed_at, file_path)) AS original_path,
         count(*) AS n
  FROM k GROUP BY ALL
)
SELECT k.file_path, k.source, k.landed_at, o.original_path
FROM k JOIN o USING (source, digest, n_bytes)
WHERE o.n > 1 AND k.file_path <> o.original_path"""

INPUT_MANIFEST_SQL = """WITH s AS (SELECT * FROM (VALUES ('orders'), ('customers'), ('products')) t(source)),
p AS (SELECT source, count(*) AS n_files, count(*) FILTER (WHERE n_bytes = 0) AS n_empty_files,
             sum(n_bytes) AS n_bytes FROM landed_files GROUP BY source)
SELECT s.source, coalesce(p.n_files, 0) > 0 AS present, CAST(coalesce(p.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(p.n_empty_files, 0) AS BIGINT) AS n_empty_files,
       CAST(coalesce(p.n_bytes, 0) AS BIGINT) AS n_bytes
FROM s LEFT JOIN p USING (source)"""


def path_manifest(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per source: whether its path exists, its files and their total size; listing only.

    The binaryFile listing reads no file content when only lengths are asked
    for. It skips zero-byte files, so an existing path with no listed file is
    present but empty.
    """
    from pyspark.errors import AnalysisException

    rows = []
    for source, path in paths.items():
        try:
            listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                       .load(path).select("length"))
            n_files, n_bytes = listing.agg(F.count(F.lit(1)), F.sum("length")).first()
            rows.append((source, True, n_files, n_bytes or 0))
        except AnalysisException:
            rows.append((source, False, 0, 0))
    return spark.createDataFrame(rows, "source string, present boolean, n_files bigint, "
                                       "n_bytes bigint")
