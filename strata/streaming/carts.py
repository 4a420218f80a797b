"""The products left in each shopper's cart, kept current from a stream of event files.

Per shopper and product only two things matter: the latest time it was put into
the cart, and the latest time it was taken out or bought.  Both are maxima, so events
may come late, twice, or again after a restart without changing the result.  The
state lies in buckets of shoppers, and a batch rewrites only the buckets it
touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import normalized_event_type
from strata.operators.buckets import BucketTable
from strata.operators.layout import cached
from strata.streaming.event_files import run_batches

STATE = "user_id long, product_id long, added struct<at: timestamp, price: double>, closed_at timestamp"


def _combined(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id", "product_id").agg(F.max("added").alias("added"), F.max("closed_at").alias("closed_at"))


def cart_changes(events: DataFrame) -> DataFrame:
    """What some events do to carts.  Events of other kinds, or without a
    shopper or product, do nothing."""
    kind, price = normalized_event_type(), F.col("price").cast("double").alias("price")
    added = F.when(kind == "cart", F.struct(F.col("event_time").alias("at"), price))
    closed = F.when(kind != "cart", F.col("event_time"))
    moves = events.filter(kind.isin("cart", "purchase", "remove_from_cart") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return _combined(moves.select("user_id", "product_id", added.alias("added"), closed.alias("closed_at")))


def open_carts(state: DataFrame) -> DataFrame:
    """``user_id``, ``product_id``, ``added_at`` and the highest ``price`` at that
    time, for each product in a cart."""
    is_open = F.col("added.at").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") < F.col("added.at")))
    return state.filter(is_open).select("user_id", "product_id", F.col("added.at").alias("added_at"), "added.price")


def run_open_carts(spark: SparkSession, landing: str, store: str, checkpoint: str, schema: StructType,
                   max_files_per_trigger: int | None = None, buckets: int = 16) -> BucketTable:
    """Bring the carts stored at ``store`` up to date with the files in
    ``landing``; read them with ``open_carts(table.latest())``."""
    table = BucketTable(spark, store)
    if not table.exists():
        table.load(spark.createDataFrame([], STATE), "user_id", buckets)

    def take_in(batch: DataFrame, epoch: int) -> None:
        with cached(cart_changes(batch)) as changes:
            table.rewrite(changes.select("user_id"), lambda held: _combined(held.unionByName(changes)), f"stream batch {epoch}")

    run_batches(spark, landing, checkpoint, schema, take_in, max_files_per_trigger)
    return table
