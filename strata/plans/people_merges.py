"""Daily merges into the people table, each rewriting only the parts it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date, utc_midnight
from strata.operators.buckets import BucketTable
from strata.plans import people
from strata.session import work_dir

MERGE_LOG = "merge_date date, inserted long, updated long, unchanged long, people long, payroll long"


def merge_by_day(table: BucketTable, changes_with_time: DataFrame) -> list[tuple]:
    """Merge the changes of each UTC date in turn, oldest first, into the people
    ``table``; returns a log row per date (see ``people_daily_merges``)."""
    salary = F.coalesce(F.col("salary").cast("long"), F.lit(0))
    per_person = table.latest().filter("id is not null").groupBy("id").agg(F.max(salary).alias("salary"))
    people_count, payroll = per_person.agg(F.count("*"), F.coalesce(F.sum("salary"), F.lit(0))).first()
    days = sorted(r[0] for r in changes_with_time.select(utc_date("updated_at")).distinct().collect())
    log = []
    for day in days:
        # A range of instants, unlike a date, is pushed into the scan.
        start, stop = (utc_midnight(F.lit(day + dt.timedelta(days=d))) for d in (0, 1))
        batch = changes_with_time.filter((F.col("updated_at") >= start) & (F.col("updated_at") < stop))
        counts, moved = table.merge(people.merge_source(batch), measures={"salary": salary})
        people_count, payroll = people_count + counts.inserted, payroll + moved["salary"]
        log.append((day, counts.inserted, counts.updated, counts.unchanged, people_count, payroll))
    return log


def people_daily_merges(spark: SparkSession, data_dir: str, root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load the people table, merge each day's changes as its next version, and
    return the log: per day the ids inserted, updated and left unchanged, then
    the people in the table and the sum of their salaries."""
    table = BucketTable(spark, root or work_dir(spark, "people_merges"))
    table.load(people.people_rows(spark, data_dir), "id", buckets)
    return spark.createDataFrame(merge_by_day(table, people.conformed_updates(spark, data_dir, keep_time=True)), MERGE_LOG)


# ------------------------------------------------------- reference SQL

_VALUES = "firstname, middlename, lastname, gender, birthdate, ssn, salary"

PEOPLE_DAILY_MERGES_SQL = f"""WITH {people.PEOPLE_ROWS_CTE}, {people.CONFORMED_CTE},
daily AS (
  SELECT day, id, {_VALUES} FROM (
    SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY updated_at DESC, {_VALUES}) AS rn
    FROM (SELECT DISTINCT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM conformed WHERE id IS NOT NULL))
  WHERE rn = 1),
held AS (
  SELECT id, max(coalesce(salary, 0)) AS pay, list(DISTINCT row({_VALUES})) AS rows
  FROM people WHERE id IS NOT NULL GROUP BY id),
steps AS (
  SELECT day, d.id, row({_VALUES}) AS new, coalesce(salary, 0) AS pay,
         lag(row({_VALUES})) OVER w AS last, lag(coalesce(salary, 0)) OVER w AS last_pay,
         row_number() OVER w AS turn
  FROM daily d WINDOW w AS (PARTITION BY d.id ORDER BY day)),
effects AS (
  SELECT s.day, turn = 1 AND h.id IS NULL AS is_new,
         CASE WHEN turn > 1 THEN new IS NOT DISTINCT FROM last ELSE h.rows IS NOT DISTINCT FROM [new] END AS same,
         s.pay - coalesce(CASE WHEN turn > 1 THEN last_pay ELSE h.pay END, 0) AS moved
  FROM steps s LEFT JOIN held h USING (id))
SELECT days.day AS merge_date, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND NOT same) AS updated,
       count(*) FILTER (NOT is_new AND same) AS unchanged,
       CAST((SELECT count(*) FROM held) + sum(count(*) FILTER (is_new)) OVER (ORDER BY days.day) AS BIGINT) AS people,
       CAST((SELECT coalesce(sum(pay), 0) FROM held) + sum(coalesce(sum(moved), 0)) OVER (ORDER BY days.day) AS BIGINT) AS payroll
FROM (SELECT DISTINCT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM conformed) days
LEFT JOIN effects ON effects.day = days.day GROUP BY days.day"""
