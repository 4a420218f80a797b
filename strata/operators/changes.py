"""Row changes on plain Parquet tables, as functions from DataFrames to a
DataFrame: conform, upsert, update, delete, and key checks.

The caller stores the result (usually as the next snapshot, see
``versions``).  Rules:

* Upsert matches keys with ``=``, so a NULL key never matches and a source
  row with a NULL key is inserted.  Matched rows take every source value,
  NULLs included; repeated target keys all update.
* Update evaluates the condition and every new value against the old row.
* Delete keeps rows whose condition is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import fail_when, utc_midnight
from strata.operators.dedup import keep_one

# Casts that never lose information, allowed when fitting a batch to a table.
WIDENING = {
    ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"),
    ("smallint", "int"), ("smallint", "bigint"), ("int", "bigint"),
    ("float", "double"), ("int", "double"), ("date", "timestamp"),
}


class SchemaMismatch(ValueError):
    """A batch cannot be fitted to a table's schema."""


def _by_lower(schema: StructType) -> dict:
    return {f.name.lower(): f for f in schema.fields}


def conform(batch: DataFrame, target: StructType, keep: tuple = ()) -> DataFrame:
    """Fit ``batch`` to ``target``: names match ignoring case, the result
    has the target's names and order, widening casts are applied (a date
    becomes midnight UTC) and batch columns with no target column are
    dropped, except those named in ``keep``, which follow unchanged.  A
    missing column or a narrowing type raises ``SchemaMismatch``."""
    fields = _by_lower(batch.schema)
    out = []
    for t in target.fields:
        f = fields.get(t.name.lower())
        if f is None:
            raise SchemaMismatch(f"column {t.name} is missing from the batch")
        src, dst = f.dataType.simpleString(), t.dataType.simpleString()
        c = F.col(f"`{f.name}`")
        if src == dst:
            out.append(c.alias(t.name))
        elif (src, dst) in WIDENING:
            out.append((utc_midnight(c) if src == "date" else c.cast(t.dataType)).alias(t.name))
        else:
            raise SchemaMismatch(f"column {t.name}: {src} does not widen to {dst}")
    return batch.select(*out, *[F.col(f"`{fields[k.lower()].name}`").alias(k) for k in keep])


def schema_diff(table: StructType, batch: StructType) -> list[tuple]:
    """(column, table type, batch type) for each column that is absent on
    one side or differs in type; names match ignoring case."""
    t, b = _by_lower(table), _by_lower(batch)
    rows = []
    for key, f in t.items():
        other = b.get(key)
        bt = other.dataType.simpleString() if other else None
        if bt != f.dataType.simpleString():
            rows.append((f.name, f.dataType.simpleString(), bt))
    for key, f in b.items():
        if key not in t:
            rows.append((f.name, None, f.dataType.simpleString()))
    return rows


def _one_per_key(df: DataFrame, key: str, time_col: str | None, message: str) -> DataFrame:
    # The greatest and the least row (after the latest time, if any) per
    # key; if they differ, two different rows compete and the job stops.
    # Two aggregates instead of a per-key sort: hot keys combine map-side.
    cols = [c for c in df.columns if c != key]
    lead_hi, lead_lo = [], []
    if time_col is not None:
        micros = F.unix_micros(F.col(time_col))
        lead_hi, lead_lo = [micros.alias("_t")], [(-micros).alias("_t")]
    hi = F.max(F.struct(*lead_hi, *[F.col(c) for c in cols]))
    lo = F.min(F.struct(*lead_lo, *[F.col(c) for c in cols]))
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(hi.alias("_hi"), lo.alias("_lo"))
    differ = F.lit(False)
    for c in cols:
        differ = differ | ~F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    one = (best.filter(fail_when(differ, message))
           .select(*[F.col(key) if c == key else F.col(f"_hi.{c}").alias(c) for c in df.columns]))
    return one.unionByName(df.filter(F.col(key).isNull()))


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """For each non-NULL key, its row with the greatest ``time_col``.

    Rows equal in every column count once; two different rows sharing the
    latest time stop the job.  NULL-key rows pass through unchanged.
    """
    return _one_per_key(df, key, time_col,
                        f"two different rows share a {key} and its latest {time_col}")


def first_latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """As ``latest_per_key``, but of different rows sharing the latest time
    the one that sorts first by the columns in order is kept, NULL last."""
    rest = [c for c in df.columns if c not in (key, time_col)]
    timed = df.filter(F.col(key).isNotNull()).withColumn("_age", -F.unix_micros(F.col(time_col)))
    latest = keep_one(timed, [key], by=["_age", *rest]).drop("_age")
    return latest.unionByName(df.filter(F.col(key).isNull()))


def unique_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key; exact repeats count once, and two different
    rows with the same key stop the job.  NULL-key rows pass through."""
    return _one_per_key(df, key, None, f"two different source rows share a {key}")


def upsert(target: DataFrame, source: DataFrame, key: str, check_source: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    Matched target rows take all source values; source rows matching no
    target row are appended; other target rows stay.  The source must hold
    each non-NULL key once: exact repeats are merged and conflicting rows
    stop the job (skip with ``check_source=False`` when already unique).

    Plan: target LEFT JOIN source (adaptive execution broadcasts a small
    source, or splits a hot target key), plus source rows whose key is not
    among the target's distinct keys.
    """
    if check_source:
        source = unique_per_key(source, key)
    cols = target.columns
    rest = [c for c in cols if c != key]
    marked = source.select(F.col(key), F.lit(True).alias("_hit"),
                           *[F.col(c).alias(f"_src_{c}") for c in rest])
    updated = target.join(marked, key, "left").select(*[
        F.col(key) if c == key else
        F.when(F.col("_hit"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
        for c in cols])
    known = target.select(key).filter(F.col(key).isNotNull()).distinct()
    inserted = source.join(known, key, "left_anti").select(*cols)
    return updated.unionByName(inserted)


def _as_column(value, dtype) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value).cast(dtype)


def update_where(df: DataFrame, condition, assignments: dict) -> DataFrame:
    """Set columns where ``condition`` holds (text or Column).

    Assignments map column names to SQL text, Columns or Python values; all
    see the row as it was, and results are cast back to the column type.
    """
    cond = F.coalesce(condition if isinstance(condition, Column) else F.expr(condition), F.lit(False))
    types = {f.name: f.dataType for f in df.schema.fields}
    lower = {k.lower(): v for k, v in assignments.items()}
    out = []
    for c in df.columns:
        if c.lower() in lower:
            new = _as_column(lower[c.lower()], types[c]).cast(types[c])
            out.append(F.when(cond, new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def delete_where(df: DataFrame, condition) -> DataFrame:
    """Remove rows where ``condition`` is true; NULL keeps the row."""
    cond = condition if isinstance(condition, Column) else F.expr(condition)
    return df.filter(~F.coalesce(cond, F.lit(False)))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows breaking a declared key: one ``null_id`` row counting NULL keys,
    and one ``repeated_id`` row per key held by two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    violation = (F.when(F.col(key).isNull(), F.lit("null_id"))
                 .when(F.col("row_count") > 1, F.lit("repeated_id")))
    return (counts.withColumn("violation", violation)
            .filter(F.col("violation").isNotNull())
            .select(key, "violation", "row_count"))
