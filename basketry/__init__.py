"""basketry: retail customer analytics on Spark.

The package turns raw invoice lines into a star schema and data marts
(sales summary, RFM, cohorts), validates them against data contracts,
segments customers with k-means and PCA, trains and explains a churn
model, scores request tables and streams, and monitors drift.

Layout:

* ``functions``  -- column expressions (dates, numbers, labels, text).
* ``sources``    -- declared-schema readers and writers (Parquet, CSV, JSON,
  model registry).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
