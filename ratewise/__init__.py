"""ratewise: review and rating analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   -- typed table loading, raw text record recovery, text sinks.
* ``functions`` -- reusable column expressions (trimming, field counting,
  number checks, vector arithmetic, text rendering of doubles).
* ``operators`` -- table operators: filters, joins, aggregates, ranking,
  keyed (last-write-wins) tables.
* ``plans``     -- end-to-end jobs built from the operators: review
  analytics, movie ratings, clustering, similarity, factorisation,
  sketches and catalogue checks.
* ``streaming`` -- Structured Streaming versions of the ingest and
  running-report jobs.

Every job is a function from DataFrames (or a session and a data folder)
to a DataFrame; nothing is collected to the driver except small,
size-bounded results such as k centroids.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
