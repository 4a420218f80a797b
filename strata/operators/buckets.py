"""A versioned table whose versions share the parts that did not change.

Rows lie in a fixed number of buckets by a hash of their key, one folder per
bucket and write.  A version is a list of such folders.  A merge adds a patch, a small
folder with all rows of its keys, to each bucket in which it inserts or changes any;
there the rows of the latest patch that has a key count.  A bucket that has ``PATCHES``
of them is rewritten whole instead.  All other folders are taken over from the version
before::

    <root>/_versions/               one small Parquet file per version
    <root>/data/<attempt>/_bucket=7/

Folders are written first and the version's row last, so readers see whole
versions only, and a merge that was killed leaves the table as it was.  Nothing is
ever overwritten: every earlier version stays readable.  There is one writer at
a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.operators import changes
from strata.operators.layout import cached
from strata.sources.tables import read_stored

_VERSIONS = ("version long, committed_at timestamp, operation string, key string, buckets int, "
             "row_schema string, parts map<int,string>, patches map<int,array<string>>")
_BUCKET = "_bucket"
_PATCH = "_patch"  # the version that wrote a patch's rows
PATCHES = 8
BUCKET_ROWS = 250_000  # so that a bucket is quickly rewritten for one change


@dataclass(frozen=True)
class MergeCounts:
    """Distinct non-NULL keys of a merge by what it did to them."""
    inserted: int
    updated: int
    unchanged: int
    rewritten: int  # buckets that were patched or rewritten


class BucketTable:
    """A folder of versions of one table, made of buckets of ``key``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> DataFrame:
        return read_stored(self.spark, f"{self.root}/_versions", _VERSIONS)

    def _state(self, version: int | None = None):
        """The row of a version, of the latest one by default; None without one."""
        rows = self._versions()
        if version is not None:
            rows = rows.filter(F.col("version") == version)
        return rows.orderBy(F.desc("version")).first()

    def exists(self) -> bool:
        return self._state() is not None

    def _record(self, version: int, operation: str, key: str, buckets: int, row_schema: str,
                parts: dict[int, str], committed_at: dt.datetime | None, patches: dict[int, list[str]] | None = None) -> int:
        when = committed_at or dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(version, when, operation, key, buckets, row_schema, parts, patches or {})], _VERSIONS)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        return version

    def _write(self, rows: DataFrame, bucket: Column) -> dict[int, str]:
        """Write ``rows`` and return the folder of each bucket that has some.
        A bucket's rows gather in few files, a large bucket's in several."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        files = self.spark.read.schema(rows.schema).parquet(path).inputFiles()
        found = {int(re.search(rf"/{_BUCKET}=(\d+)/", file)[1]) for file in files}
        return {b: f"{path}/{_BUCKET}={b}" for b in found}

    def load(self, rows: DataFrame, key: str, buckets: int | None = None, committed_at: dt.datetime | None = None) -> int:
        """Write ``rows`` as a new version that shares nothing; returns its number.
        Without ``buckets`` there is one per ``BUCKET_ROWS`` rows, 8 at least."""
        last = self._state()
        buckets = buckets or max(8, rows.count() // BUCKET_ROWS)
        parts = self._write(rows, _bucket_of(key, buckets))
        return self._record(last.version + 1 if last else 0, "load", key, buckets, rows.schema.json(), parts, committed_at)

    def _read(self, state, parts: list[int] | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The rows of a version, or of some buckets; with ``keys``, only rows that have one of them."""
        schema = StructType.fromJson(json.loads(state.row_schema))
        chosen = lambda folders: [path for b, path in sorted((folders or {}).items()) if parts is None or b in parts]
        patches = [path for of_bucket in chosen(state.patches) for path in of_bucket]
        paths = chosen(state.parts) + patches
        if not paths:
            return self.spark.createDataFrame([], schema)

        def stored(some: list[str]) -> DataFrame:
            rows = self.spark.read.schema(StructType([*schema.fields, StructField(_PATCH, LongType())])).parquet(*some)
            return rows if keys is None else rows.join(keys, state.key, "left_semi")

        if not patches:
            return stored(paths).select(*schema.names)
        newest = stored(patches).filter(F.col(state.key).isNotNull()).groupBy(state.key).agg(F.max(_PATCH).alias("_newest"))
        return (stored(paths).join(newest, state.key, "left").filter(F.col("_newest").isNull() | (F.col(_PATCH) == F.col("_newest")))
                .select(*schema.names))

    def read_version(self, version: int) -> DataFrame:
        """The rows of a version, as they were when it was written."""
        state = self._state(version)
        if state is None:
            raise ValueError(f"version {version} does not exist")
        return self._read(state)

    def latest(self) -> DataFrame:
        state = self._state()
        if state is None:
            raise ValueError(f"no version under {self.root}")
        return self._read(state)

    def history(self) -> DataFrame:
        """version, committed_at and operation of every version."""
        return self._versions().select("version", "committed_at", "operation")

    def parts(self, version: int) -> dict[int, list[str]]:
        """The folders of each bucket of a version, patches last."""
        state = self._state(version)
        patches = state.patches or {}
        return {b: [*filter(None, [state.parts.get(b)]), *patches.get(b, [])] for b in {*state.parts, *patches}}

    def merge(self, source: DataFrame, committed_at: dt.datetime | None = None,
              measures: dict[str, Column] | None = None) -> tuple[MergeCounts, dict[str, int]]:
        """Upsert ``source`` (one row per non-NULL key, the table's columns) as
        the next version.

        Matched rows take all source values, copies of a key alike; new keys and
        rows with a NULL key are appended.  Buckets in which nothing
        changes keep their folder.  ``measures`` maps names to whole-number
        expressions over a row; returned with the counts is by how much the
        merge moved each one's total over distinct keys.
        """
        with cached(source) as source:
            return self._merge(source, committed_at, measures or {})

    def _merge(self, source: DataFrame, committed_at: dt.datetime | None, measures: dict[str, Column]) -> tuple[MergeCounts, dict[str, int]]:
        state = self._state()
        key, bucket = state.key, _bucket_of(state.key, state.buckets)
        asked = [r[0] for r in source.select(bucket).distinct().collect()]
        with cached(self._read(state, asked, source.select(key))) as held:
            others = [c for c in held.columns if c != key]
            # Copies of a key are combined before the join, so it moves a row per key.
            before = held.filter(F.col(key).isNotNull()).groupBy(key).agg(
                *[f(F.struct(*others)).alias(n) for f, n in ((F.min, "_low"), (F.max, "_high"))],
                *[F.max(m).alias(f"_{n}") for n, m in measures.items()])
            after = source.select(key, F.struct(*others).alias("_new"), *[m.alias(f"_new_{n}") for n, m in measures.items()])
            same = F.col("_new").eqNullSafe(F.col("_low")) & F.col("_new").eqNullSafe(F.col("_high"))
            known, is_key = F.col("_low").isNotNull(), F.col(key).isNotNull()
            effects = (after.join(before, key, "left").groupBy(bucket.alias(_BUCKET)).agg(
                F.count_if(is_key & ~known).alias("inserted"), F.count_if(known & ~same).alias("updated"),
                F.count_if(known & same).alias("unchanged"), F.count_if(~is_key).alias("keyless"),
                *[F.sum(F.when(is_key, F.coalesce(f"_new_{n}", F.lit(0)) - F.coalesce(f"_{n}", F.lit(0)))).alias(f"_{n}") for n in measures])
                .collect())
            touched = [r[_BUCKET] for r in effects if r.inserted or r.updated or r.keyless]
            parts, patches = dict(state.parts), dict(state.patches or {})
            full = [b for b in touched if len(patches.get(b, [])) >= PATCHES]
            light = [b for b in touched if b not in full]
            if light:
                merged = changes.upsert(held.filter(bucket.isin(light)), source.filter(bucket.isin(light)), key, check_source=False)
                for b, path in self._write(merged.withColumn(_PATCH, F.lit(state.version + 1).cast("long")), bucket).items():
                    patches[b] = [*patches.get(b, []), path]
        if full:
            parts |= self._write(changes.upsert(self._read(state, full), source.filter(bucket.isin(full)), key, check_source=False), bucket)
            patches = {b: paths for b, paths in patches.items() if b not in full}
        self._record(state.version + 1, "merge", key, state.buckets, state.row_schema, parts, committed_at, patches)
        counts = MergeCounts(*[sum(r[c] for r in effects) for c in ("inserted", "updated", "unchanged")], len(touched))
        return counts, {n: sum(r[f"_{n}"] or 0 for r in effects) for n in measures}

    def rewrite(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame], operation: str = "rewrite") -> int:
        """Replace the rows of all buckets that ``keys`` (a column) fall into by
        what ``change`` makes of them, as the next version; returns how many
        buckets that were.  ``change`` must leave rows in their bucket."""
        state = self._state()
        bucket = _bucket_of(state.key, state.buckets)
        touched = [r[0] for r in keys.select(bucket).distinct().collect()]
        parts, patches = ({b: path for b, path in (folders or {}).items() if b not in touched} for folders in (state.parts, state.patches))
        if touched:
            parts |= self._write(change(self._read(state, touched)), bucket)
        self._record(state.version + 1, operation, state.key, state.buckets, state.row_schema, parts, None, patches)
        return len(touched)


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
