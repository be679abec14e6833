"""cinelake: batch and streaming analytics for movie-ratings data on Apache Spark.

The library turns raw block-format rating text and a Latin-1 title catalogue
into typed lake datasets and catalog tables, and computes per-title summaries,
rankings, data-quality reports, time series, approximate statistics and rating
models.  Every job is expressed with the DataFrame API so Catalyst plans it and
the work scales out with the cluster.

Sub-packages:

* ``functions`` - column expressions (white-space stripping, id checks, decades,
  exact half-up rounding of means).
* ``sources``   - readers: the block-format rating parser, the Latin-1 title
  decoder, strict CSV reads and the lake tables.
* ``sinks``     - writers: CSV shards, Parquet datasets, external and
  partitioned catalog tables, warehouse tables.
* ``operators`` - reusable relational building blocks (bounded broadcast join,
  per-group top-k, title summaries, keyed upserts).
* ``plans``     - the runnable jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs over the lake and rating files.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel with each job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
