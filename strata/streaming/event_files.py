"""Stream delivered event files into bronze, and keep a stored daily count
current as files arrive.

Both jobs read a landing folder as a file stream and keep their progress in
a checkpoint folder, so they can be stopped at any point and started again:
a restart resumes after the last committed batch.

* ``ingest`` appends each new file to a Parquet bronze table exactly once
  (the file sink records committed batches next to the data) and stamps the
  rows with the batch time.
* ``run_daily_counts`` keeps a running count per (UTC date, raw event type).
  Late rows add to the day they belong to; nothing is dropped for lateness,
  so the state holds one row per day and type ever seen -- small, since it
  is bounded by days times types, not by events.  After each batch the full
  aggregate is committed as a new snapshot of the stored table; a replayed
  batch whose snapshot exists is skipped, so restarts never double count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import utc_date
from strata.operators.layout import session_conf
from strata.operators.versions import SnapshotTable


# How delivered CSV files are read: a header line, doubled quotes inside
# quoted text, spaces kept, and a value of the wrong type stops the load.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST",
               "recursiveFileLookup": "true"}

# A landing folder may hold a folder per file.  A task lists many of them, as one alone takes less time than a task.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 32}
# Tasks that keep the daily counts, which are few rows whatever the number of events.
COUNT_TASKS = 8
# Times in a form that Parquet keeps statistics of, and that is written faster.
TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _stream(spark: SparkSession, landing: str, schema: StructType,
            max_files_per_trigger: int | None, file_format: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(file_format).load(landing)


def ingest(spark: SparkSession, landing: str, bronze: str, checkpoint: str, schema: StructType,
           max_files_per_trigger: int | None = None, file_format: str = "parquet") -> None:
    """Load every file in ``landing`` not loaded yet into ``bronze``; runs
    until the files present at start are done.  ``file_format`` is
    ``parquet`` or ``csv`` (with a header)."""
    with session_conf(spark, {**LISTING, **TIMES}):
        rows = _stream(spark, landing, schema, max_files_per_trigger, file_format)
        stamped = rows.select(*[F.col(f.name) for f in schema.fields],
                              F.current_timestamp().alias("ingestion_ts"))
        query = (stamped.writeStream.format("parquet")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(bronze))
        query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_batches(spark: SparkSession, landing: str, checkpoint: str, schema: StructType,
                take_in: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Hand every file in ``landing`` not handled yet to ``take_in``, batch by
    batch.  A batch that was interrupted comes again under the same number."""
    with session_conf(spark, LISTING):
        query = (_stream(spark, landing, schema, max_files_per_trigger).writeStream
                 .option("checkpointLocation", checkpoint).foreachBatch(take_in).trigger(availableNow=True).start())
        query.awaitTermination()
    if query.exception():
        raise query.exception()


def daily_counts(rows: DataFrame, ts: str = "event_time", kind: str = "event_type") -> DataFrame:
    """Events per UTC date and raw type, for a batch or a stream."""
    return rows.groupBy(utc_date(ts).alias("event_date"), F.col(kind)).agg(
        F.count(F.lit(1)).alias("events"))


_BATCH = "stream batch "


def run_daily_counts(spark: SparkSession, landing: str, store: str, checkpoint: str,
                     schema: StructType, max_files_per_trigger: int | None = None) -> SnapshotTable:
    """Bring the stored daily counts up to date with the files in
    ``landing``; returns the stored table."""
    table = SnapshotTable(spark, store)

    def commit(batch: DataFrame, epoch: int) -> None:
        last = table.last_operation()
        if last and int(last.removeprefix(_BATCH)) >= epoch:
            return
        table.commit(batch, f"{_BATCH}{epoch}")

    with session_conf(spark, {**LISTING, "spark.sql.shuffle.partitions": COUNT_TASKS}):
        counts = daily_counts(_stream(spark, landing, schema, max_files_per_trigger))
        query = (counts.writeStream.outputMode("complete")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(commit)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    if query.exception():
        raise query.exception()
    return table
