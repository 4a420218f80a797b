"""Catalog objects: views follow their base data and refuse writes; a
failing insert adds nothing; declared keys are recorded."""

import os

import pytest
from pyspark.errors import AnalysisException

from strata.operators import catalog
from strata.plans import members

from .conftest import data_root


def test_view_follows_base_data_and_refuses_inserts(spark, scratch):
    # A private copy of the member rows, so the test can change it.
    src = spark.read.parquet(os.path.join(data_root(), "sf0.001", "member.parquet"))
    folder = f"{scratch}/data"
    src.write.parquet(f"{folder}/member.parquet")
    view = members.member_view_name_age(spark, folder, namespace="club_view_t")
    before = view.count()
    assert view.columns == ["name", "age"]
    spark.createDataFrame([(999, "Extra Person", 40, None)], src.schema) \
        .write.mode("append").parquet(f"{folder}/member.parquet")
    spark.catalog.refreshTable("club_view_t.member")
    assert spark.table("club_view_t.member_name_age").count() == before + 1
    with pytest.raises(AnalysisException):
        catalog.insert_values(spark, "club_view_t.member_name_age", [("x", 1)])


def test_bad_insert_adds_nothing_and_key_is_recorded(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    table = members.setup_members(spark, members.members(spark, d), "club_ins_t", f"{scratch}/club")
    n = spark.table(table).count()
    with pytest.raises(Exception):
        catalog.insert_values(spark, table, [(1, "ok", 3), (2, "bad", "not a number")])
    assert spark.table(table).count() == n
    catalog.insert_values(spark, table, [("Named Only", 30)], columns=["name", "age"])
    row = spark.table(table).filter("name = 'Named Only'").first()
    assert row.id is None and row.age == 30
    assert catalog.declared_key(spark, table) == "id"
