"""Compare a DataFrame with a DuckDB statement over the same Parquet tables,
as bags of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["shop_event", "product_listing", "shopper", "state_area", "people_line",
          "person_update", "member"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, con, sql: str):
    """(ok, message): column names and the bags of rows must agree."""
    got_cols = [c.lower() for c in df.columns]
    res = con.execute(sql)
    want_cols = [d[0].lower() for d in res.description]
    want = normalized(res.fetchall())
    got = normalized(df.collect())
    if got_cols != want_cols:
        return False, f"columns {got_cols} != {want_cols}"
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        return False, (f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                       f"extra {extra}; missing {missing}")
    return True, f"{sum(got.values())} rows"
