"""People CSV files from disk, and tables published under a key.  All people are made up for the tests."""

import os

import pytest

from strata.operators.publishing import publish
from strata.plans.people_files import load_people_files
from strata.session import unique_name

HEADER = "id,firstname,middlename,lastname,gender,birthdate,ssn,salary"
FILES = {
    "a.csv": HEADER + '\n1,Ana,,"Quill,\nJr ""Q""",F,1990-01-02,900-1,5\r\n\n2,"Bo\r\nB",x,Lee,M,,,\n3,too,few\n'
             "4,Cy,,Lee,M,yesterday,,1\n1,Ana,,\"Quill,\nJr \"\"Q\"\"\",F,1990-01-02,900-1,5\n",
    "b.csv": HEADER + '\r\n5,Di,,Ray,F,,,7\r\n6,Ed,,"never closed,M,,,1\n7,lost,,in,M,,,2\n',
    "c.csv": HEADER,
    "d.csv": "",
}


def test_people_files_with_fields_that_span_lines(spark, tmp_path):
    for name, text in FILES.items():
        os.makedirs(tmp_path / "in" / f"file_name={name}")
        (tmp_path / "in" / f"file_name={name}" / "part.csv").write_bytes(text.encode())
    found = load_people_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = sorted(((r.file_name, r.id, r.firstname, r.lastname, r.salary, r.bad_record) for r in found.collect()), key=repr)
    quill = ("a.csv", 1, "Ana", 'Quill,\nJr "Q"', 5, None)
    assert rows == sorted([
        quill, quill, ("a.csv", 2, "Bo\r\nB", "Lee", None, None), ("a.csv", None, None, None, None, "3,too,few"),
        ("a.csv", None, None, None, None, "4,Cy,,Lee,M,yesterday,,1"), ("b.csv", 5, "Di", "Ray", 7, None),
        ("b.csv", None, None, None, None, '6,Ed,,"never closed,M,,,1\n7,lost,,in,M,,,2\n')], key=repr)


@pytest.fixture
def name(spark):
    return f"default.{unique_name('keyed')}"


def test_a_delivery_that_breaks_the_key_changes_nothing(spark, scratch, name):
    made = lambda rows: spark.createDataFrame(rows, "id long, name string")
    refused = publish(made([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")]), name, "id", scratch)
    assert (refused.rows, refused.null_keys, refused.repeated_keys, refused.published) == (5, 2, 1, False)
    assert {(r.id, r.row_count) for r in spark.read.parquet(refused.refused).collect()} == {(None, 2), (1, 2)}
    assert spark.table(name).columns == ["id", "name"] and spark.table(name).count() == 0
    assert publish(made([(1, "a"), (2, "b")]), name, "id", scratch).published
    assert not publish(made([(3, "x"), (3, "y")]), name, "id", scratch).published
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (2, "b")]
    assert publish(made([]), name, "id", scratch).published and spark.table(name).count() == 0
