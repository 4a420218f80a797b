"""Physical layout jobs: co-locate keys, cluster for lookups, compact files.

None of these change rows; they only decide which rows share a partition or
a file.  Each rewrite goes to a new folder, and the caller switches readers
to it in one step (see ``catalog.switch_view``).
"""

from __future__ import annotations

import contextlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition so that all rows of one key sit in one partition."""
    return df.repartition(num_partitions, key) if num_partitions else df.repartition(key)


@contextlib.contextmanager
def cached(df: DataFrame, storage_level=None):
    """Materialize ``df`` once (memory, spilling to disk) for the queries
    run inside the block, and release it afterwards."""
    from pyspark import StorageLevel
    kept = df.persist(storage_level or StorageLevel.MEMORY_AND_DISK)
    kept.count()
    try:
        yield kept
    finally:
        kept.unpersist()


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Apply runtime SQL settings for the duration of a block."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_clustered(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str],
                    num_partitions: int) -> None:
    """Write ``df`` partitioned by ``partition_by`` with rows sorted by
    ``cluster_by`` inside each partition value.

    Range partitioning on (partition columns, cluster columns) hands each
    task one contiguous key range, so within a partition value the files
    hold key ranges that do not overlap and a point lookup reads at most one
    file per partition value (Parquet min/max statistics skip the rest).  A
    large partition value is spread over many tasks by its key range.
    """
    keys = [*partition_by, *cluster_by]
    (df.repartitionByRange(num_partitions, *keys)
       .sortWithinPartitions(*keys)
       .write.mode("errorifexists")
       .partitionBy(*partition_by)
       .parquet(path))


def z_order(df: DataFrame, keys: list[str], bits: int = 6) -> Column:
    """A number whose order keeps rows near each other that are near in all of
    ``keys`` (numeric).

    Each key is cut into ``2 ** bits`` ranges of about equal row counts, and
    the bits of the ranges' numbers alternate, the highest first, so no key
    leads.  NULL counts as the lowest value.
    """
    steps = 1 << bits
    bounds = df.approxQuantile(keys, [i / steps for i in range(1, steps)], 0.25 / steps)

    def rank(key: str, of_key: list[float]) -> Column:
        """How many bounds lie below; a frequent value that spans several ranges has the first one's."""
        below = F.filter(F.array(*map(F.lit, of_key)).cast("array<double>"), lambda b: b < F.col(key))
        return F.when(F.col(key).isNull(), 0).otherwise(F.size(below))

    ranks = [rank(*pair) for pair in zip(keys, bounds)]
    z = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for rank in ranks:
            z = F.shiftleft(z, 1).bitwiseOR(F.shiftright(rank, bit).bitwiseAND(1).cast("long"))
    return z


def write_z_ordered(df: DataFrame, path: str, keys: list[str], num_files: int) -> None:
    """Write ``df`` in about ``num_files`` files that each cover a small range
    of every one of ``keys``, so that a lookup by any of them skips most files
    by their Parquet statistics."""
    order = ["_z", *keys]
    (df.withColumn("_z", z_order(df, keys)).repartitionByRange(num_files, *order)
     .sortWithinPartitions(*order).drop("_z").write.mode("errorifexists").parquet(path))


def rows_per_file(df: DataFrame, target_bytes: int) -> int:
    """How many rows make a file of ``target_bytes``, by the size of the files
    that ``df`` is read from; 0, for no limit, if there are none."""
    files, rows = [unquote(f) for f in df.inputFiles()], df.count()
    if not files or not rows:
        return 0
    size = df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    return max(1, int(target_bytes * rows / size))


def write_compacted(df: DataFrame, path: str, partition_by: list[str],
                    target_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite ``df``, read from files, into few files of about
    ``target_bytes`` per partition value.

    A rebalance on the partition columns sends each partition value to one
    task; adaptive execution merges small ones and splits large ones.  It splits
    only where map tasks end, so a task also starts a new file after as many
    rows as make the target size.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": int(target_bytes),
    }
    with session_conf(df.sparkSession, settings):
        (df.hint("rebalance", *partition_by)
           .write.mode("errorifexists")
           .option("maxRecordsPerFile", rows_per_file(df, target_bytes))
           .partitionBy(*partition_by)
           .parquet(path))
