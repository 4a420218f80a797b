"""Linking person ids, on planted matches and near misses.  All people are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.groups import connected
from strata.plans import people_matching
from strata.plans.people_matching import match_persons, one_edit_apart

DAY, OTHER_DAY = dt.date(1980, 5, 1), dt.date(1980, 5, 2)
COLUMNS = "id long, ssn string, born date, firstname string, lastname string"


def persons(spark, rows):
    return {r.id: (r.person_id, r.ids) for r in match_persons(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_matches_and_near_misses(spark):
    found = persons(spark, [
        (10, "900-1", DAY, "Ana", "Smith"), (10, "900-1", DAY, "Ana", "Smith"),
        (11, None, DAY, "ANA", "smyth"),        # one letter replaced, case ignored
        (12, None, DAY, "Ana", "Smythe"),       # one more than 11: carried on to 10
        (13, "900-1", DAY, "Bo", None),         # number and day of 10
        (14, "900-1", OTHER_DAY, "Ana", "Smith"),  # another day
        (15, None, DAY, "Ana", "Smiht"),        # two letters changed places: two edits
        (16, None, DAY, "Ána", "Smith"),        # accents count
        (17, None, None, "Ana", "Smith"), (18, None, None, "Ana", "Smith"),  # NULL matches nothing
        (None, "900-2", DAY, "Cy", "Lee"), (20, "900-2", DAY, "X", "Y"), (21, None, DAY, "Cy", "Leé"),  # linked by the record without an id
        (30, None, DAY, "Di", "ab"), (31, None, DAY, "Di", "ba"),  # equal after one removal each, but two edits apart
    ])
    assert found == {10: (10, 4), 11: (10, 4), 12: (10, 4), 13: (10, 4), 14: (14, 1), 15: (15, 1), 16: (16, 1), 17: (17, 1),
                     18: (18, 1), 20: (20, 2), 21: (20, 2), 30: (30, 1), 31: (31, 1)}


def test_only_records_that_match_others_are_linked(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(people_matching, "connected", lambda links: sizes.append(links.count()) or connected(links))
    rows = [(i, f"900-{i}", DAY, f"name {i}", "Lee") for i in range(50)] + [(60, "900-7", DAY, "Di", "Ray"), (None, None, DAY, "Di", "Ray")]
    found = persons(spark, rows)
    assert sizes == [2] and found == {**{i: (i, 1) for i in range(50)}, 7: (7, 2), 60: (7, 2)}


def test_one_edit_apart_equals_all_pairs(spark):
    choice = random.Random(7)
    names = sorted({"".join(choice.choices("abé", k=choice.randint(1, 5))) for _ in range(120)})

    def near(a, b):
        a, b = sorted((a, b), key=len)
        return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))

    rows = spark.createDataFrame([(1, n) for n in names] + [(2, "a"), (3, "x" * 3000)], "block int, name string")
    links = {(r.one, r.other) for r in one_edit_apart(rows, ["block"], "name").collect()}
    assert all(near(a, b) for a, b in links)
    groups = lambda pairs: {r.node: r.first for r in connected(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert groups(sorted(links)) == groups([(a, b) for a in names for b in names if a < b and near(a, b)])


def test_long_chains_and_single_nodes_connect(spark):
    chain = [(i, i + 1) for i in range(300)] + [(900, 900), (None, 5)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.first for r in connected(spark.createDataFrame(chain, "a long, b long").select(F.col("a"), F.col("b"))).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900}
