"""expworks: run and measure machine-learning experiments on Spark.

An experiment reads one table, prepares features, splits it into training and
test rows, fits Spark ML stages, scores the held-out rows and returns a run
report plus per-task or per-stage execution metrics, all as DataFrames.

Subpackages:

* ``sources``   -- readers and writers for tables and text exports.
* ``functions`` -- column expressions (keyed hashing, text cleaning, dates).
* ``operators`` -- DataFrame operators: features, splits, evaluators, event-log
  metrics, approximate statistics, corpus and text features.
* ``plans``     -- the experiment workflow, specification documents, and the
  named jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the metrics and scoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
