"""Where rows lie, who may see them and what a column accepts, on small
invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import with_tax
from strata.functions.udfs import with_tax_pandas
from strata.operators import catalog
from strata.operators.layout import repartition_by_key
from strata.plans import people
from strata.plans.shoppers import create_masked_view
from strata.session import unique_name


def test_each_key_lies_in_one_partition(spark):
    rows = spark.range(4000).select((F.col("id") % 37).alias("user_id"), "id").unionByName(
        spark.range(50).select(F.lit(None).cast("long").alias("user_id"), "id"))
    laid_out = repartition_by_key(rows.repartition(9), "user_id", 6).withColumn("at", F.spark_partition_id())
    places = laid_out.groupBy("user_id").agg(F.count_distinct("at").alias("n"), F.count("*").alias("rows")).collect()
    assert {r.n for r in places} == {1} and sum(r.rows for r in places) == 4050
    assert laid_out.select("at").distinct().count() > 1


def test_vectorized_tax_equals_the_expression(spark):
    prices = [None, 0.0, -3.0, 19.99, 1e12]
    rows = spark.createDataFrame([(p,) for p in prices], "price double")
    for row in rows.select("price", with_tax("price").alias("built_in"), with_tax_pandas("price").alias("vectorized")).collect():
        assert row.built_in == row.vectorized and (row.price is None) == (row.vectorized is None)


def test_masked_view_without_states_shows_nothing(spark, scratch):
    namespace = unique_name("masked")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{scratch}/{namespace}.db'")
    columns = "customer_id BIGINT, full_name STRING, email STRING, state STRING, city STRING, signup_ts TIMESTAMP"
    catalog.create_table(spark, f"{namespace}.source", columns, f"{scratch}/source")
    catalog.insert_values(spark, f"{namespace}.source", [(1, "n", "a@b.c", "QA", "c", None), (2, "n", None, None, "c", None)])
    for states, want in (([], []), (["QA"], [1])):
        create_masked_view(spark, f"{namespace}.source", f"{namespace}.shown", states)
        assert [r.customer_id for r in spark.table(f"{namespace}.shown").collect()] == want


def test_appended_person_must_fit_the_columns(spark):
    table = spark.createDataFrame([], people.PEOPLE_DDL)
    good = people.DEFAULT_NEW_PERSON
    assert people.append_row(spark, table, good).count() == 1
    for bad in (("not a number", *good[1:]), good[:-1], (*good[:-1], "much")):
        with pytest.raises((TypeError, ValueError)):
            people.append_row(spark, table, bad)
