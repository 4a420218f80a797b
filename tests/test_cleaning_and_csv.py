"""Layer rules and CSV text parsing on hand-built rows.

All names, ids and numbers below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.plans import people
from strata.sources import csv_text

UTC = dt.timezone.utc
BORN = dt.datetime(1980, 6, 1, 23, 30, tzinfo=UTC)

# (id, firstname, middlename, lastname, gender, ssn, salary)
SILVER_CASES = [
    (1, "Ann", "B", "Cole", "F", "000-1", 0),
    (2, "Bo", "C", "Dunn", "M", "000-2", 1),
    (3, "Cy", "D", "East", "M", "000-3", 9999),
    (4, "Di", "E", "Ford", "F", "000-4", 10000),
    (5, "Ed", "", "Gale", "M", "000-5", 49999),
    (6, "Flo", None, "Hart", "F", "000-6", 50000),
    (7, "Gus", None, "Ives", "M", "000-6", 60000),
    (8, "Hal", "G", "Jones", "M", "000-8", 99999),
    (9, "Ida", "H", "King", "F", "000-9", 100000),
    (10, "Jo", "I", "Lane", "F", "000-10", None),
    (11, "Di", "E", "Ford", "F", "000-4", 70000),
    (12, "Ann", "B", "Cole", "F", "000-1", 20000),
]


def bronze_rows(spark):
    data = [(i, f, m, l, g, BORN, s, sal) for i, f, m, l, g, s, sal in SILVER_CASES]
    df = spark.createDataFrame(data, people.PEOPLE_STRUCT)
    return people.bronze(df)


def test_silver_rules_in_order(spark):
    silver = people.silver(bronze_rows(spark))
    got = {r.id: r for r in silver.collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 8, 12]
    assert got[5].fullName == "Ed  Gale"
    assert got[6].fullName is None
    assert {i: got[i].price_tier for i in got} == {
        2: "budget", 3: "budget", 4: "mid", 5: "mid", 6: "premium", 8: "premium", 12: "mid"}
    assert got[2].birthdate == dt.date(1980, 6, 1)
    assert silver.columns == ["id", "firstname", "middlename", "lastname", "gender", "birthdate",
                              "ssn", "salary", "ingestion_ts", "fullName", "price_tier"]


def test_gold_tables(spark):
    silver = people.silver(bronze_rows(spark))
    stats = {r.gender: r for r in people.gold_stats(silver).collect()}
    assert (stats["F"].num_people, round(stats["F"].avg_salary, 4), stats["F"].min_salary,
            stats["F"].max_salary) == (3, 26666.6667, 10000, 50000)
    assert (stats["M"].num_people, stats["M"].avg_salary, stats["M"].min_salary,
            stats["M"].max_salary) == (4, 39999.5, 1, 99999)
    tiers = {r.price_tier: r.id_count for r in people.gold_tier_counts(silver).collect()}
    assert tiers == {"budget": 2, "mid": 3, "premium": 2}


def test_one_load_instant_for_all_rows(spark):
    stamps = bronze_rows(spark).select("ingestion_ts").distinct().collect()
    assert len(stamps) == 1


# Lines of a made-up export: quoting, a doubled quote, a carriage return, a
# blank line, short and long lines, and values that do not fit their type.
LINES = [
    ("f1.csv", 1, "id,firstname,middlename,lastname,gender,birthdate,ssn,salary"),
    ("f1.csv", 2, '1,Ann,,"Cole, Jr.",F,1968-01-21T05:00:00.000Z,900-00-0001,"49,654"'),
    ("f1.csv", 3, '2,Bo,"","Dunn ""the elder""",M,1970-02-03,900-00-0002,100\r'),
    ("f1.csv", 4, ""),
    ("f1.csv", 5, "3,Cy"),
    ("f1.csv", 6, "4,Di,E,Ford,F,1971-02-30T00:00:00Z,900-00-0004,5,extra"),
    ("f1.csv", 7, "x5,Ed,F,Gale,M,unknown,900-00-0005,99999999999"),
    ("f2.csv", 1, "id,firstname,middlename,lastname,gender,birthdate,ssn,salary"),
    ("f2.csv", 2, "6, Flo ,G,Hart,f,,900-00-0006,-12"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_typed_load(spark, lines):
    got = {r.lastname: r for r in csv_text.typed(lines).collect()}
    assert len(got) == 6
    a = got["Cole, Jr."]
    assert (a.id, a.middlename, a.salary) == (1, None, None)
    assert a.birthdate == dt.datetime(1968, 1, 21, 5, 0)
    b = got['Dunn "the elder"']
    assert (b.id, b.middlename, b.salary, b.birthdate) == (2, None, 100, dt.datetime(1970, 2, 3))
    assert got[None].firstname == "Cy" and got[None].salary is None
    assert got["Ford"].birthdate is None and got["Ford"].salary == 5
    e = got["Gale"]
    assert (e.id, e.birthdate, e.salary) == (None, None, None)
    f = got["Hart"]
    assert (f.id, f.firstname, f.gender, f.birthdate, f.salary) == (6, " Flo ", "f", None, -12)


def test_positional_and_header_reads(spark, lines):
    pos = csv_text.positional(lines).collect()
    assert len(pos) == 8
    assert sum(1 for r in pos if r._c0 == "id") == 2
    names = csv_text.header_names(lines)
    assert names == [n for n, _ in csv_text.PEOPLE_SCHEMA]
    strings = csv_text.header_strings(lines, names).collect()
    assert len(strings) == 6
    assert all(isinstance(v, (str, type(None))) for r in strings for v in r)


def test_rejects(spark, lines):
    got = {r.line_no: (r.file_name, r.field_count, r.reason) for r in csv_text.rejects(lines).collect()}
    assert got == {5: ("f1.csv", 2, "field_count"), 6: ("f1.csv", 9, "field_count"),
                   7: ("f1.csv", 8, "bad_value"), 2: ("f1.csv", 8, "bad_value")}


def test_inferred_types(spark, lines):
    names = csv_text.header_names(lines)
    typed = csv_text.infer_types(csv_text.header_strings(lines, names))
    types = dict((f.name, f.dataType.simpleString()) for f in typed.schema.fields)
    assert types["firstname"] == "string"
    assert types["salary"] == "string"


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("ab@x.test", "audio.pro.kettle", " 12.50 ", 1250.0),
         ("a@b@c", ".x", "1,250", 1250.01),
         ("plain", "nodot", "n/a", None),
         (None, None, None, -3.0)],
        "email string, code string, price_text string, price double")
    got = df.select(C.mask_email("email"), C.first_segment("code"), C.strict_number("price_text"),
                    C.price_label("price")).collect()
    assert [tuple(r) for r in got] == [
        ("****@x.test", "audio", 12.5, "Standard"),
        ("****@c", "", None, "Premium"),
        ("****", "nodot", None, None),
        (None, None, None, "Standard")]


def test_utc_helpers_ignore_session_zone(spark):
    ts = dt.datetime(2026, 10, 31, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(C.utc_date("t"), C.utc_month_start("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == (dt.date(2026, 10, 31), dt.date(2026, 10, 1))


def test_delivery_slot_parsing(spark):
    df = spark.createDataFrame([("events/2026-11-02/0700-node001.csv",), ("events/2026-13-02/0700-n.csv",),
                                ("elsewhere.csv",)], "source_file string")
    got = df.select(C.delivery_date("source_file"), F.unix_seconds(C.delivery_slot("source_file"))).collect()
    assert got[0][0] == dt.date(2026, 11, 2)
    assert got[0][1] == int(dt.datetime(2026, 11, 2, 7, tzinfo=UTC).timestamp())
    assert tuple(got[1]) == (None, None) and tuple(got[2]) == (None, None)
