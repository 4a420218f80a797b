"""Read the input tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.catalog import muted_error_log


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections applied
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored table at ``path``, or no rows if nothing was stored yet."""
    try:
        with muted_error_log():
            return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
