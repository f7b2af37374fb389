"""Named queries. Each takes a SparkSession and a data directory, runs one job or report, and returns the result.

Queries that persist data write to a new directory under `spark.checkpoint.dir`. To control the
output paths, call the underlying functions in `vacancyflow.jobs` and `vacancyflow.streaming` directly.
"""
