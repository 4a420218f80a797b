"""strata: lakehouse jobs on stock Apache Spark.

Raw files and exported text become typed bronze tables, cleaned silver
tables and aggregated gold tables.  Row changes (upsert, update, delete,
append) are written as numbered snapshots that can be read back by version
or by time.  Shop click-stream analysis covers joins, aggregates, rankings
and window functions.  Everything is expressed with the DataFrame and SQL
APIs so that Catalyst plans it and the work scales with the cluster.

Sub-packages:

* ``sources``   -- reading tables and CSV text (positional, header, typed).
* ``functions`` -- column expressions shared by the jobs.
* ``operators`` -- reusable DataFrame operators (dedup, ranking, upsert,
  snapshots, layout rewrites, catalog objects).
* ``plans``     -- the jobs themselves, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
* ``streaming`` -- Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
