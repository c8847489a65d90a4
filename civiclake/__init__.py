"""civiclake: Spark jobs that turn raw city open-data exports into clean, typed tables.

The package is organised as

* ``civiclake.functions`` - column expressions (number, date and code parsing,
  coordinates, distances).  Pure ``Column -> Column`` builders, all JVM-side.
* ``civiclake.operators`` - reusable ``DataFrame -> DataFrame`` transforms
  (schema conformance, filters, dedup, aggregates, spatial and graph joins).
* ``civiclake.sources`` - readers and writers: tolerant CSV scans with a
  delimiter probe, the bronze landing job, silver sinks, table loaders.
* ``civiclake.plans`` - the dataset jobs (bronze to silver) and the analytic
  queries built on the silver tables.
* ``civiclake.streaming`` - Structured Streaming and incremental loaders.
"""

__version__ = "0.1.0"
