"""Loading delivered people CSV files in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.versions import SnapshotTable
from strata.sources import csv_files, csv_text


def load_people_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the files below ``folder`` (see ``csv_files.records``): accepted rows
    become the next version of the people table at ``<root>/people``, bad records
    that of ``<root>/quarantine``.  Returns both, a row per data record."""
    found = csv_files.checked_records(spark, folder)
    people, quarantine = SnapshotTable(spark, f"{root}/people"), SnapshotTable(spark, f"{root}/quarantine")
    # Rejects first: a load that stops midway then never hides that some rows are missing.
    quarantine.commit(found.filter("bad_record is not null").select("file_name", "bad_record"), "load files")
    people.commit(found.filter("bad_record is null").select("file_name", *csv_text.PEOPLE_COLUMNS), "load files")
    return people.latest().unionByName(quarantine.latest(), allowMissingColumns=True)
