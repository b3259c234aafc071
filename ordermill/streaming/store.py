"""A keyed result table kept current from a stream's update batches.

Streaming aggregations run in update mode, so each micro-batch carries only
the keys whose running values changed. ``KeyedSnapshotSink`` is a
``foreachBatch`` target that upserts those rows into the stored result. Each
batch writes a new immutable version folder and then a log entry naming it;
a batch whose id is already logged is skipped, so a replay after a restart
changes nothing. Readers always open the version named by the last entry.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.utils import AnalysisException


# What Spark reports for a folder that doesn't exist or holds no finished write.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _raise_unless_missing(error: AnalysisException) -> None:
    """Only a missing entry means that nothing is stored yet; anything else must not restart the totals."""
    if error.getCondition() not in NOTHING_STORED:
        raise error


def stored_entries(spark: SparkSession, log_path: str) -> list[Row]:
    """Every entry of a log folder; none when nothing is stored yet."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(log_path).collect()
    except AnalysisException as error:
        _raise_unless_missing(error)
        return []


class KeyedSnapshotSink:
    def __init__(self, folder: str, keys: tuple[str, ...]):
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.log_path = f"{self.folder}/_versions"
        # The last entry this sink logged. Only one query writes a result
        # folder, so a later batch id is known to be new and its predecessor
        # is this entry; storage is only consulted when a query (re)starts.
        self._last = None

    def _entry(self, spark: SparkSession, batch_id: int):
        """The log entry of one batch, or None (also when a write of it never completed)."""
        try:
            return spark.read.parquet(f"{self.log_path}/batch-{batch_id:012d}-*").first()
        except AnalysisException as error:
            return _raise_unless_missing(error)

    def _latest_before(self, spark: SparkSession, batch_id: int):
        """The newest entry below ``batch_id``; batch ids are consecutive, so this is
        normally the previous id."""
        for earlier in range(batch_id - 1, -1, -1):
            entry = self._entry(spark, earlier)
            if entry is not None:
                return entry
        return None

    def _latest(self, spark: SparkSession):
        try:
            log = spark.read.option("recursiveFileLookup", "true").parquet(self.log_path)
        except AnalysisException as error:
            return _raise_unless_missing(error)
        return log.orderBy(log.batch_id.desc()).first()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._last is not None and batch_id <= self._last.batch_id:
            return
        if self._last is not None and batch_id > self._last.batch_id:
            last = self._last
        else:
            if self._entry(spark, batch_id) is not None:
                # Stored before a stop, but not yet committed by the stream. It must still be
                # evaluated: that is what writes the stream's own state for this batch.
                batch.write.format("noop").mode("overwrite").save()
                return
            last = self._latest_before(spark, batch_id)
        if last is not None:
            previous = spark.read.parquet(last.version)
            same_key = reduce(lambda a, b: a & b,
                              [previous[k].eqNullSafe(batch[k]) for k in self.keys])
            merged = previous.join(batch, same_key, "left_anti").unionByName(batch)
        else:
            merged = batch
        version = f"{self.folder}/v-{batch_id:012d}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(version)
        # A fresh folder per attempt: an attempt that died mid-write leaves a
        # folder without data, which lookups ignore and nothing needs to remove.
        spark.createDataFrame([(batch_id, version)], "batch_id long, version string") \
            .write.mode("errorifexists") \
            .parquet(f"{self.log_path}/batch-{batch_id:012d}-{uuid.uuid4().hex}")
        self._last = Row(batch_id=batch_id, version=version)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The current result; empty with ``schema`` when no batch has been stored."""
        last = self._latest(spark)
        if last is None:
            if schema is None:
                raise FileNotFoundError(f"no stored result under {self.folder}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(last.version)
