"""Jobs whose result has a run-time part or is open by design, checked by
their laws: a preview is a sub-bag of the input, bronze and silver equal
their statements apart from the load time, inferred types fit every value."""

import datetime as dt
import os
from collections import Counter

from strata.plans import people, shop_events

from .conftest import data_root
from .oracle import compare, duck


def test_preview_is_a_sub_bag(spark):
    d = os.path.join(data_root(), "odd")
    every = Counter(map(tuple, shop_events.events(spark, d).collect()))
    for n in (0, 20, 10 ** 7):
        got = Counter(map(tuple, shop_events.events_preview_rows(spark, d, n=n).collect()))
        assert sum(got.values()) == min(n, sum(every.values()))
        assert not got - every


def test_bronze_and_silver_apart_from_load_time(spark, scratch):
    d = os.path.join(data_root(), "odd")
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0) - dt.timedelta(seconds=1)
    bronze = people.people_bronze_ingest(spark, d, f"{scratch}/b")
    stamps = bronze.selectExpr("unix_seconds(ingestion_ts) AS s").distinct().collect()
    assert len(stamps) == 1 and stamps[0].s >= int(start.timestamp())
    con = duck(d)
    ok, msg = compare(bronze.drop("ingestion_ts"), con, people.PEOPLE_TABLE_LOAD_SQL)
    assert ok, msg
    silver = people.people_silver_clean(spark, d, f"{scratch}/s").drop("ingestion_ts")
    ok, msg = compare(silver, con, f"WITH {people._SILVER} SELECT * FROM silver")
    assert ok, msg


def test_inferred_types_fit_the_text(spark):
    d = os.path.join(data_root(), "odd")
    strings = people.people_csv_header_strings(spark, d)
    typed = people.people_csv_inferred(spark, d)
    assert typed.count() == strings.count()
    assert typed.columns == strings.columns
    kinds = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    assert kinds["id"] == "bigint" and kinds["firstname"] == "string"
    # Nothing that was text turned into NULL by the chosen type.
    for name, kind in kinds.items():
        if kind != "string":
            assert typed.filter(f"`{name}` IS NULL").count() == strings.filter(f"`{name}` IS NULL").count()
