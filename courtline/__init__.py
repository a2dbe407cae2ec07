"""courtline: tennis results, Grand Slam point logs and a match win model on Spark.

The package turns landed tour result files, slam match lists, point-by-point logs,
a label file and a tournament tier lookup into enriched match tables, per-event
point tables, per-match features and a win-probability model.  Every job is a
Spark DataFrame plan; the heavy lifting (scans, joins, aggregations, model
fitting) runs on the executors.

Layout:

* ``functions``  column expressions (codes, parsers, keys) used by every job
* ``sources``    table readers and landing of raw CSV / drifting Parquet files
* ``operators``  DataFrame-to-DataFrame jobs (tour, slams, features, stats ...)
* ``ml``         the win-probability model (Spark ML pipelines)
* ``plans``      end-to-end jobs that read a table folder and write results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
