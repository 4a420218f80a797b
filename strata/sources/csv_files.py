"""Delivered CSV files whose quoted fields may span lines, read in batch.

Spark's own reader drops where a bad record ended once a quote went wrong.  Here
each file is one value, cut into records inside the JVM: a line break within
double quotes belongs to its field, any other ends the record.  A file is thus read
by one task, as any reader must that follows quotes from the start of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import csv_text

# Text up to a line break, where quoted runs may hold breaks; a quote that never closes runs to the end of the file.
# Possessive, so that the matcher's stack stays flat on long fields.
_RECORD = r'([^"\n]*+(?:"[^"]*+(?:"|\z)[^"\n]*+)*+)(?:\n|\z)'


def records(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name``, ``line_no`` (the record's number in its file, from 1) and
    ``line``, its text, of every record below ``folder``, which holds a folder
    ``file_name=<name>`` per delivered file."""
    files = spark.read.text(folder, wholetext=True)
    found = F.regexp_extract_all("value", F.lit(_RECORD), 1)
    return files.select(F.col("file_name").cast("string"), F.posexplode(found).alias("place", "line")).select(
        "file_name", (F.col("place") + 1).cast("long").alias("line_no"), "line")


def checked_records(spark: SparkSession, folder: str, schema=csv_text.PEOPLE_SCHEMA, checked=("id", "birthdate", "salary")) -> DataFrame:
    """Every data record with its ``file_name``, its typed values, and
    ``bad_record``: NULL, or the text of a record with a wrong number of fields,
    a value of the wrong type, or a quote that never closes, whose values are
    then all NULL.  A file's first record is its header."""
    found = csv_text.classify(records(spark, folder), schema, checked)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    bad = F.col("reason").isNotNull() | (quotes % 2 == 1)
    return found.select("file_name", *[F.when(~bad, F.col(n)).alias(n) for n, _ in schema], F.when(bad, F.col("line")).alias("bad_record"))
