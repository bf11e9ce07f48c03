"""fathom: DataFrame-in, DataFrame-out analytics on Spark.

The package covers keyword ranking over an article dump, clustering of Q&A threads,
record-linkage profiling, regression, classification and descriptive statistics, as
Spark jobs that scale with the tables they read.

Layout:

* ``fathom.sources``    -- table schemas, readers, parsers of raw lines, output folders
* ``fathom.functions``  -- column expressions (hash sampling, normal CDF, trimming ...)
* ``fathom.operators``  -- reusable DataFrame operators (text, profiling, stats,
  sampling, joins of threads, k-means, regression, classification, k-NN)
* ``fathom.plans``      -- the jobs over the project tables, one function per job,
  each taking ``(spark, data_dir)`` and returning a DataFrame
* ``fathom.streaming``  -- Structured Streaming versions of the ingest and count jobs
"""

__version__ = "0.1.0"
