"""ranklab: recommendation and response-prediction data work on Spark.

The library turns raw event logs, rating tables, surveys and sparse feature
files into point-in-time training sets, encodes and splits them
reproducibly, trains linear, tree, factorization and neural models across a
cluster and evaluates them with grouped AUC, normalised Gini, focal loss and
related metrics.  Everything is expressed with DataFrames, Spark SQL
expressions and ``pyspark.ml``; Python code that runs inside tasks works on
Arrow batches of partitions that Spark has already split and shuffled.

Sub-packages:

* ``sources``   - readers, ingest jobs and writers for the raw tables.
* ``functions`` - ``Column`` expressions (row-level features, hashing, array math).
* ``operators`` - table-level operators: profiles, encoders, splits, metrics,
  statistics, embeddings and model training.
* ``plans``     - end-to-end jobs that compose operators over the raw tables.
* ``streaming`` - Structured Streaming ingest.
"""

__all__ = ["session"]
