"""tidewell: Spark-native batch and streaming jobs for an orders shop and a sensor message log.

The package is organised by role:

* ``sources``   - readers for tables, message logs (batch and stream), CSV/JSON files and JDBC.
* ``functions`` - Column-level building blocks (text casts, JSON payload decoding, rounding).
* ``operators`` - DataFrame -> DataFrame transformations (quality rules, cleaning, features,
  monitoring, lineage, analytics, regression).
* ``sinks``     - writers (CSV exports, snapshots, versioned tables, JDBC refresh).
* ``streaming`` - Structured Streaming jobs built from the operators.
* ``plans``     - end-to-end jobs and named queries taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
