"""cuewise: turn movie-dialogue corpora into labelled "what is said next" training data on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   - corpus tables, raw delimited deliveries, the CSV training-set sink.
* ``functions`` - column expressions shared by the operators (ordinals, draws, tokens).
* ``operators`` - corpus joins, per-pair sequence logic, sampling, data-quality checks,
  profiles, approximate summaries, ingest merges and dialogue overlap groups.
* ``plans``     - whole jobs (training set, learning job, refresh) and one function per
  named query taking ``(spark, folder)``.
* ``streaming`` - Structured Streaming versions of the ingest and example jobs.
"""

__version__ = "0.1.0"
