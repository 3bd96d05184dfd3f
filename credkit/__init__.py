"""credkit: credit-application classification on Spark DataFrames.

The package turns raw application and monthly credit-record tables into
labelled feature vectors, profiles and cleans them, and trains and scores
gradient-boosted trees, random forests and perceptrons with ``pyspark.ml``.

Layout:

* ``credkit.sources``    table schemas, readers and writers (Parquet, CSV, uploads)
* ``credkit.functions``  column expressions shared by many jobs
* ``credkit.operators``  DataFrame -> DataFrame building blocks
* ``credkit.plans``      end-to-end jobs that read tables and compose operators
* ``credkit.streaming``  Structured Streaming jobs over the bureau status feed
"""

__version__ = "0.1.0"
