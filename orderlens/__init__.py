"""orderlens: turn dirty order-line exports into trustworthy business metrics with Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``orderlens.sources``   read the landed exports and lookups, write and export the clean table;
* ``orderlens.functions`` column expressions shared by every job (lenient casts, date parsers,
  exact rounding);
* ``orderlens.operators`` profiling audits, repair rules, KPIs and outlier checks;
* ``orderlens.plans``     whole jobs: the cleaning pipeline, the incremental merge, the scorecard;
* ``orderlens.streaming`` the continuous forms of ingest, dedup, duplicate keys and status mix;
* ``orderlens.jobs``      one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
