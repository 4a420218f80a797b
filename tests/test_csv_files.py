"""The line-table CSV readers agree with Spark's CSV file reader on the
same text written out as files, and catalog helpers behave."""

import os

from pyspark.sql import functions as F

from strata.operators.layout import cached
from strata.plans import people, shop_events
from strata.sources import csv_text

from .conftest import data_root


def _bag(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_line_parser_matches_spark_csv_files(spark, scratch):
    lines = people.people_lines(spark, os.path.join(data_root(), "sf0.001"))
    folder = f"{scratch}/export"
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(folder))
    names = [n for n, _ in csv_text.PEOPLE_SCHEMA]
    header = spark.read.csv(folder, header=True, escape='"').drop("file_name")
    assert header.columns == names
    assert _bag(header) == _bag(csv_text.header_strings(lines, names))
    raw = spark.read.csv(folder, escape='"').drop("file_name")
    mine = csv_text.positional(lines, width=len(raw.columns))
    assert _bag(raw) == _bag(mine)
    inferred = spark.read.csv(folder, header=True, inferSchema=True, escape='"').drop("file_name")
    assert inferred.count() == header.count()


def test_layers_get_catalog_names(spark):
    out = people.people_layers_refresh(spark, os.path.join(data_root(), "sf0.001"), prefix="lyr")
    assert out.count() > 0
    assert {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()} >= {
        "lyr_bronze", "lyr_silver", "lyr_gold"}
    assert spark.table("lyr_silver.silver").count() > 0


def test_sql_and_dataframe_counts_agree(spark):
    d = os.path.join(data_root(), "sf0.001")
    a = shop_events.event_type_counts(spark, d)
    b = shop_events.event_type_counts(spark, d, via_sql=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cached_block_reads_memory(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    with cached(df) as kept:
        assert "InMemoryRelation" in kept._jdf.queryExecution().optimizedPlan().toString()
        assert kept.filter("x = 10").count() == 1
    assert not df.is_cached
