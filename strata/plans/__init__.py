"""The jobs.  Each public job is a function ``(spark, data_dir, ...)`` that
reads the input tables under ``data_dir`` and returns a DataFrame; jobs that
store tables write below the session's checkpoint folder unless given a
``root``.  Optional keyword arguments carry each job's parameters."""
