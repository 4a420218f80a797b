"""Finding which person ids of several sources belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import trim_to_null, utc_date
from strata.operators.groups import connected
from strata.plans import people
from strata.session import checkpoint_root, work_dir


def one_edit_apart(names: DataFrame, block: list[str], name: str) -> DataFrame:
    """Links between the names of one block that are a single inserted, removed or
    replaced character apart: the ``block`` columns, ``one`` and ``other``.
    ``names`` holds each name of a block once, and no NULL.

    Names that differ in one place are equal without it, so each name is listed
    without each of its characters, and equal remains meet: never all pairs.
    Names with the same remain and place differ in one character, so such a group is no
    larger than the alphabet, and one name stands for it.
    """
    crowded = names.groupBy(*block).count().filter("count > 1").drop("count")
    some = names.join(crowded, block, "left_semi").withColumnRenamed(name, "one").withColumn("long", F.length("one"))
    rest = lambda i: F.xxhash64(F.concat(F.substring("one", F.lit(1), i - 1), F.substring("one", i + 1, F.col("long"))))
    remains = some.select(*block, "one", "long", F.posexplode(F.transform(F.sequence(F.lit(1), F.greatest("long", F.lit(1))), rest)).alias("place", "rest"))
    replaced = (remains.groupBy(*block, "long", "place", "rest").agg(F.sort_array(F.collect_set("one")).alias("group"))
                .filter("size(group) > 1").select(*block, F.explode("group").alias("one"), F.col("group")[0].alias("other")).filter("one <> other"))
    shorter = some.select(*block, F.col("one").alias("other"), (F.col("long") + 1).alias("long"), F.xxhash64("one").alias("rest"))
    removed = remains.join(shorter, [*block, "long", "rest"]).select(*block, "one", "other")
    return replaced.union(removed).distinct()


def match_persons(records: DataFrame) -> DataFrame:
    """``id``, ``person_id`` and ``ids`` for each distinct non-NULL id of ``records``
    (``id``, ``ssn``, ``born`` date, ``firstname``, ``lastname``).

    Records belong together if they share their id, their ssn and birth
    date, or their birth date and first name with last names at most one edit
    apart (ignoring case); NULL matches nothing.  ``person_id`` is the least id of
    all records linked over any number of steps.  Records without an id link
    others and get no row.
    """
    checkpoint_root(records.sparkSession)
    names = records.withColumns({"firstname": F.lower("firstname"), "lastname": F.lower("lastname")}).distinct()
    # Ids are the nodes, and so is each record without one; ids sort before those.
    names = names.withColumn("node", F.when(F.col("id").isNotNull(), F.struct(F.lit(0).alias("kind"), "id", F.lit("").alias("record"))).otherwise(
        F.struct(F.lit(1).alias("kind"), "id", F.to_json(F.struct("ssn", "born", "firstname", "lastname")).alias("record")))).checkpoint()

    # Records that share a key link to its least node.  Most keys are one node's alone and link nothing.
    def alike(rows: DataFrame, key: list[str]) -> DataFrame:
        shared = rows.groupBy(*key).agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most").drop("most")
        return rows.join(shared, key).filter("node <> least").select("node", "least")

    numbered = names.filter("ssn is not null and born is not null")
    named = names.filter("born is not null and firstname is not null and lastname is not null")
    near = one_edit_apart(named.select("born", "firstname", "lastname").distinct(), ["born", "firstname"], "lastname")
    bearers = named.groupBy("born", "firstname", "lastname").agg(F.min("node").alias("node"))
    bearer = lambda name, node: bearers.withColumnsRenamed({"lastname": name, "node": node})
    by_near_name = near.join(bearer("one", "a"), ["born", "firstname", "one"]).join(bearer("other", "b"), ["born", "firstname", "other"])
    links = alike(numbered, ["born", "ssn"]).union(alike(named, ["born", "firstname", "lastname"])).union(by_near_name.select("a", "b")).toDF("a", "b").checkpoint()

    linked = connected(links).filter("node.id is not null").select(F.col("node.id").alias("id"), F.col("first.id").alias("person_id")).checkpoint()
    linked = linked.join(linked.groupBy("person_id").agg(F.count("*").alias("ids")), "person_id")
    return (names.select("id").filter("id is not null").distinct().join(linked, "id", "left")
            .select("id", F.coalesce("person_id", "id").alias("person_id"), F.coalesce("ids", F.lit(1)).alias("ids")))


def people_match_persons(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored cross-reference from every id of the people export and the change
    batch to its person."""
    exported = people.people_standardize(spark, data_dir)
    changed = people.conformed_updates(spark, data_dir)
    changed = changed.withColumns({c: trim_to_null(F.col(c)) for c in ("firstname", "lastname", "ssn")})
    columns = ["id", "ssn", utc_date("birthdate").alias("born"), "firstname", "lastname"]
    path = f"{root or work_dir(spark, 'people_matching')}/person_ids"
    match_persons(exported.select(*columns).union(changed.select(*columns))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------- reference SQL

# Recursive, over pairs of ids; for small tables.
PEOPLE_MATCH_PERSONS_SQL = f"""WITH RECURSIVE exported AS ({people.PEOPLE_STANDARDIZE_SQL}), {people.CONFORMED_CTE},
records AS (
  SELECT DISTINCT id, ssn, CAST(birthdate AS DATE) AS born, lower(firstname) AS first, lower(lastname) AS last
  FROM (SELECT id, ssn, birthdate, firstname, lastname FROM exported
        UNION ALL SELECT id, nullif(trim(ssn), ''), birthdate, nullif(trim(firstname), ''), nullif(trim(lastname), '') FROM conformed)),
numbered AS (SELECT *, coalesce(id, -row_number() OVER ()) AS node FROM records),
links AS (
  SELECT DISTINCT a.node AS a, b.node AS b FROM numbered a JOIN numbered b ON a.born = b.born AND (a.ssn = b.ssn OR a.first = b.first AND (
    a.last = b.last
    OR length(a.last) = length(b.last) AND len(list_filter(range(length(a.last)), lambda i:
         left(a.last, i) = left(b.last, i) AND substr(a.last, i + 2) = substr(b.last, i + 2))) > 0
    OR length(a.last) = length(b.last) + 1 AND len(list_filter(range(length(a.last)), lambda i:
         left(a.last, i) || substr(a.last, i + 2) = b.last)) > 0
    OR length(b.last) = length(a.last) + 1 AND len(list_filter(range(length(b.last)), lambda i:
         left(b.last, i) || substr(b.last, i + 2) = a.last)) > 0))),
reach AS (
  SELECT DISTINCT id AS start, id AS node FROM records WHERE id IS NOT NULL
  UNION SELECT start, b FROM reach JOIN links ON node = a)
SELECT start AS id, min(node) FILTER (node IN (SELECT id FROM records)) AS person_id,
       count(*) FILTER (node IN (SELECT id FROM records)) AS ids FROM reach GROUP BY start"""
