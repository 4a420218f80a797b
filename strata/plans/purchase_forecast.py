"""How likely each active shopper is to buy in the days after a cut-off.

A logistic regression learns from the days before the cut-off: what users did
until an earlier cut-off, and whether they bought between the two.  The same
measures at the cut-off itself give the forecast, so nothing later bears on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import normalized_event_type
from strata.operators.dedup import distinct_with_min
from strata.plans import shop_events
from strata.session import unique_name, work_dir

CUTOFF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 15
# An event's weight falls to 1/e in so many days; short and long together
# tell a user who has just come from one who comes all the time.
MEMORY_DAYS = (3, 12)
KINDS = ("view", "cart", "purchase")


def days_before(at: dt.datetime) -> Column:
    """Days from the event until ``at``; negative if the event is later."""
    return (F.lit(int(at.timestamp())) - F.unix_seconds("event_time")) / 86400


def behaviour(events: DataFrame, at: dt.datetime, span: int = HORIZON_DAYS) -> DataFrame:
    """Per user with an event before ``at``: the faded numbers of their events
    of each kind, as logarithms, and how long ago the last one was.  Only the
    last ``span`` days are looked at, so that the measures mean the same at an
    earlier time, with less behind it."""
    age = F.col("age")
    faded = [F.log1p(F.sum(F.when((F.col("kind") == kind) & (age <= span), F.exp(-age / days)).otherwise(0.0))).alias(f"{kind}_{days}")
             for kind in KINDS for days in MEMORY_DAYS]
    return (events.withColumn("age", days_before(at)).filter("age > 0").groupBy("user_id")
            .agg(*faded, F.log1p(F.least(F.min("age"), F.lit(span))).alias("idle")))


def with_outcome(users: DataFrame, events: DataFrame, at: dt.datetime, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``users`` with ``bought``: whether they buy within ``horizon`` days from ``at`` on."""
    age = days_before(at)
    buyers = (events.filter((F.col("kind") == "purchase") & (age <= 0) & (age > -horizon))
              .select("user_id", F.lit(True).alias("bought")).distinct())
    return users.join(buyers, "user_id", "left").fillna(False, ["bought"])


def forecast(events: DataFrame, at: dt.datetime, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``user_id``, ``purchase_probability`` and ``bought`` for every user with
    an event before ``at``.  ``events`` holds ``user_id``, ``event_time`` and
    ``kind``, each event once.

    Where all or none of the earlier users bought, or there are none, nothing
    tells users apart, and all get the earlier share of buyers, counted with
    one more buyer and one more other user."""
    earlier = at - dt.timedelta(days=horizon)
    learned = with_outcome(behaviour(events, earlier, horizon), events, earlier, horizon)
    users = with_outcome(behaviour(events, at, horizon), events, at, horizon)
    total, buyers = learned.agg(F.count(F.lit(1)), F.count_if("bought")).first()
    if buyers in (0, total):
        return users.select("user_id", F.lit((buyers + 1) / (total + 2)).alias("purchase_probability"), "bought")
    measures = [c for c in learned.columns if c not in ("user_id", "bought")]
    vectors = VectorAssembler(inputCols=measures, outputCol="features")
    model = LogisticRegression(regParam=1e-3, labelCol="label").fit(
        vectors.transform(learned.withColumn("label", F.col("bought").cast("double"))).select("features", "label"))
    # The model's formula as columns: the model itself holds on to the session, which can't always be sent to tasks.
    log_odds = sum((F.col(c) * float(w) for c, w in zip(measures, model.coefficients)), F.lit(model.intercept))
    return users.select("user_id", (1 / (1 + F.exp(-log_odds))).alias("purchase_probability"), "bought")


def customer_purchase_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                               root: str | None = None) -> DataFrame:
    """The forecast for all users active before ``cutoff``, stored."""
    root = f"{root or work_dir(spark, 'shop_gold')}/{unique_name('forecast')}"
    # Events after the horizon have no part, so the scan leaves them out.
    delivered = shop_events.events(spark, data_dir).filter(
        F.col("user_id").isNotNull() & (F.col("event_time") < F.lit(cutoff + dt.timedelta(days=HORIZON_DAYS))))
    (distinct_with_min(delivered, shop_events.IDENTITY, "source_file")
     .select("user_id", "event_time", normalized_event_type("event_type").alias("kind")).write.parquet(f"{root}/events"))
    forecast(spark.read.parquet(f"{root}/events"), cutoff).write.parquet(f"{root}/users")
    return spark.read.parquet(f"{root}/users")
