"""tripflow: a Spark-native library for city trip analytics.

The package turns raw taxi and for-hire trip data into checked staging
models, fact tables, revenue reports and live streaming views, using only
the Spark DataFrame, SQL and Structured Streaming APIs.

Layout:

* ``functions``  column expressions (casts, hashes, codecs, user functions)
* ``operators``  generic DataFrame operators (filters, joins, aggregates,
  dedupe, top-k, set operations, data-quality checks, batch scoring)
* ``sources``    scans, sinks, catalog tables, load modes, JDBC and topics
* ``plans``      the trip domain: staging, facts, marts, reports and jobs
* ``streaming``  Structured Streaming jobs and continuously kept views
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
