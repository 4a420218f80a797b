"""Tables whose declared key holds for every reader.

Parquet tables don't enforce keys, so a delivery is written and checked where
no reader looks.  Only one that keeps the key takes the table's name, in one
catalog operation; a refused one leaves readers on the rows they had.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import catalog, changes


@dataclass(frozen=True)
class Delivery:
    """What became of a delivery; ``refused`` is the folder of its offending keys."""
    rows: int
    null_keys: int
    repeated_keys: int
    refused: str | None

    @property
    def published(self) -> bool:
        return self.refused is None


def publish(delivery: DataFrame, name: str, key: str, root: str) -> Delivery:
    """Replace the rows of the table ``name`` by ``delivery``, unless a row's ``key``
    is NULL or in two rows or more (exact repeats count).  The name is made, without
    rows, if it is new.  Offending keys, with how often each occurs, are stored
    below ``root``."""
    spark, run = delivery.sparkSession, uuid.uuid4().hex
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {catalog.quote(f.name)}" for f in delivery.schema)
    catalog.create_view(spark, name, f"SELECT {columns} WHERE false", properties={"primary_key": key})
    path, refused = f"{root}/deliveries/{run}", f"{root}/refused/{run}"
    delivery.write.parquet(path)
    # Checked as stored: what readers get is what was checked.
    stored = spark.read.schema(delivery.schema).parquet(path)
    changes.key_violations(stored, key).write.parquet(refused)
    found = spark.read.parquet(refused).agg(
        F.coalesce(F.sum(F.when(F.col("violation") == "null_id", F.col("row_count"))), F.lit(0)),
        F.count_if(F.col("violation") == "repeated_id")).first()
    if any(found):
        return Delivery(stored.count(), *found, refused)
    catalog.create_view(spark, name, f"SELECT * FROM parquet.`{path}`", replace=True, properties={"primary_key": key})
    return Delivery(stored.count(), 0, 0, None)
