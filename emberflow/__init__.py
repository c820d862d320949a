"""emberflow: analytics jobs expressed as Spark DataFrame plans.

Modules:

* ``sources``   – table loading, file formats, JDBC copies, broker payload decoding.
* ``functions`` – reusable column expressions (text, codes, vectors, parsing).
* ``operators`` – composite DataFrame operators (keyed two-level aggregation,
  salting, cogroup, dense indexes, histograms, sampling, PageRank).
* ``plans``     – the named jobs: one function ``(spark, base_dir) -> DataFrame``
  per job, with DuckDB reference SQL beside it where SQL can state the answer.
* ``streaming`` – Structured Streaming jobs over broker messages and log files.
* ``ml``        – ``pyspark.ml`` feature preparation, models, metrics and tuning.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "ml"]
