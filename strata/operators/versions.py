"""Numbered snapshots of a table, readable by version or by time.

A snapshot table lives in one folder::

    <root>/v000000-<attempt>/ ...     full copy of version 0 (Parquet)
    <root>/v000001-<attempt>/ ...
    <root>/_history/        one small Parquet file per commit

A commit writes the new version's folder first and then appends its history
row; readers go through the history, so they never see a half-written
version, and a failed write leaves the previous version current; the next
attempt writes to a folder of its own.  Each
version is a full copy, so a commit costs the size of the table, and there
is one writer at a time.  Versions start at 0 and commit times never go
backwards.  A commit with ``restart`` begins a new history at version 0; the
row it appends makes the switch, so readers see the old table until then.

``publish`` gives the table a catalog name: a view of the latest version that
also remembers the folder, so ``SnapshotTable.named`` finds every version by
the table's name.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata.operators import catalog
from strata.session import unique_name

HISTORY_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("committed_at", TimestampType(), False),
    StructField("operation", StringType(), False),
    StructField("num_rows", LongType(), False),
    StructField("path", StringType(), False),
    StructField("generation", LongType()),
    StructField("mark", TimestampType()),
])

_ROOT_PROPERTY = "snapshot_root"

_BARE_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def from_micros(micros: int) -> dt.datetime:
    """Epoch microseconds as an aware UTC datetime."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def as_utc(value) -> dt.datetime:
    """A date, datetime or ISO text as an aware UTC datetime; a bare date is
    midnight UTC and text without a zone is read as UTC."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).strip()
    if _BARE_DATE.match(text):
        text += "T00:00:00"
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


class SnapshotTable:
    """A folder of numbered table snapshots plus their history."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = f"{self.root}/_history"

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> SnapshotTable:
        """The table published under the catalog name ``name``."""
        root = catalog.properties(spark, name).get(_ROOT_PROPERTY)
        if root is None:
            raise ValueError(f"{name} is not a versioned table")
        return cls(spark, root)

    def publish(self, name: str) -> None:
        """Point ``name`` at the latest version, columns included, in one
        catalog operation.  A plain table found under that name is renamed
        away first, its data untouched."""
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW":
            self.spark.sql(f"ALTER TABLE {catalog.quote(name)} "
                           f"RENAME TO {catalog.quote(unique_name(name + '_before'))}")
        catalog.create_view(self.spark, name, f"SELECT * FROM parquet.`{self._history_rows()[-1]['path']}`",
                            replace=True, properties={_ROOT_PROPERTY: self.root})

    def _history_rows(self) -> list:
        try:
            with catalog.muted_error_log():
                hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        except Exception as err:
            # No commit yet: the history folder does not exist.
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        # Times travel as epoch microseconds, so no time zone setting of the
        # session or of this process can shift them.
        rows = hist.select("version", F.unix_micros("committed_at").alias("micros"),
                           "operation", "num_rows", "path",
                           F.coalesce("generation", F.lit(0)).alias("generation"),
                           F.unix_micros("mark").alias("mark")).collect()
        current = max((r["generation"] for r in rows), default=0)
        return sorted(({**r.asDict(), "committed_at": from_micros(r["micros"]),
                        "mark": None if r["mark"] is None else from_micros(r["mark"])}
                       for r in rows if r["generation"] == current), key=lambda r: r["version"])

    def exists(self) -> bool:
        return bool(self._history_rows())

    def commit(self, df: DataFrame, operation: str, committed_at=None, restart: bool = False,
               mark=None) -> int:
        """Write ``df`` as the next version and record it; returns the
        version number.  The default time is now, or the last version's if
        that is later.  ``restart`` starts over at version 0.  ``mark``, if
        given, is kept with the version (see ``last_mark``)."""
        rows = self._history_rows()
        generation = rows[-1]["generation"] + restart if rows else 0
        if restart:
            rows = []
        version = rows[-1]["version"] + 1 if rows else 0
        last = rows[-1]["committed_at"] if rows else None
        when = as_utc(committed_at) if committed_at is not None else dt.datetime.now(dt.timezone.utc)
        if last and when < last:
            if committed_at is not None:
                raise ValueError(f"commit time {when} is before version {rows[-1]['version']}")
            when = last
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        # The row count is gathered while the snapshot is written, not by a
        # second pass over it.
        seen = Observation(f"commit-{version}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        num_rows = int(seen.get["rows"])
        entry = self.spark.createDataFrame(
            [(version, when, operation, num_rows, path, generation, None if mark is None else as_utc(mark))],
            HISTORY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.history_path)
        return version

    def history(self) -> DataFrame:
        """One row per version: version, committed_at, operation, num_rows."""
        hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        generation = F.coalesce("generation", F.lit(0))
        return (hist.filter(generation == self._history_rows()[-1]["generation"])
                .select("version", "committed_at", "operation", "num_rows"))

    def last_operation(self) -> str | None:
        rows = self._history_rows()
        return rows[-1]["operation"] if rows else None

    def last_mark(self) -> dt.datetime | None:
        """The greatest mark stored with any version."""
        return max((r["mark"] for r in self._history_rows() if r["mark"]), default=None)

    def restore(self, version: int, committed_at=None) -> int:
        """Make the rows of ``version`` current again, as a new version; an
        unknown version raises and changes nothing."""
        return self.commit(self.read_version(version), "restore", committed_at)

    def _read(self, row) -> DataFrame:
        return self.spark.read.parquet(row["path"])

    def read_version(self, version: int) -> DataFrame:
        """The rows version ``version`` held when it was written."""
        for row in self._history_rows():
            if row["version"] == version:
                return self._read(row)
        raise ValueError(f"version {version} does not exist")

    def read_as_of(self, when) -> DataFrame:
        """The latest version committed at or before ``when`` (a bare date
        is midnight UTC); earlier than version 0 is an error."""
        t = as_utc(when)
        chosen = None
        for row in self._history_rows():
            if as_utc(row["committed_at"]) <= t:
                chosen = row
        if chosen is None:
            raise ValueError(f"no version was committed at or before {t.isoformat()}")
        return self._read(chosen)

    def latest(self) -> DataFrame:
        rows = self._history_rows()
        if not rows:
            raise ValueError(f"no version under {self.root}")
        return self._read(rows[-1])

    def latest_version(self) -> int | None:
        rows = self._history_rows()
        return rows[-1]["version"] if rows else None
