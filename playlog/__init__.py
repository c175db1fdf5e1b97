"""playlog: listening-history pages to an analytics-ready star schema, on Spark.

Nested "recently played" pages (one per listener and poll) are flattened into a
fact table of plays and two dimensions (albums, artists). Each load keeps the
last 24 hours of every poll, removes duplicates deterministically, runs
data-quality checks before any write and appends only keys that are not stored
yet, either as a batch or incrementally with Structured Streaming.

Subpackages:

* ``functions`` - column expressions (time parsing, zones, release dates).
* ``sources``   - page readers, the stored star tables and the JDBC sink.
* ``operators`` - DataFrame-to-DataFrame steps: flatten, filter, deduplicate,
  anti-join, checks, audits and listening analytics.
* ``plans``     - batch loads composed from the operators.
* ``streaming`` - the same loads and a few live reports as streaming queries.
* ``jobs``      - one runnable job per report or load over a folder of tables.
"""

__version__ = "0.1.0"
