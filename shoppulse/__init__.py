"""Real-time e-commerce analytics on Spark.

The package turns an online shop's raw feeds -- the app's log topic and the
change-data-capture topics over the shop database -- into daily-active-device
tables, per-table change streams, current user/province/product dimensions,
enriched orders and dashboard reports.

Layout:

* ``functions`` -- column expressions shared by the jobs (JSON decoding,
  time bucketing, labels).
* ``sources`` / ``sinks`` -- reading topics and tables, writing keyed and
  day-partitioned tables, topic folders and the raw archive.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks; each works on a
  batch or a streaming frame unless it says otherwise.
* ``plans`` -- complete batch jobs over a folder of tables.
* ``streaming`` -- restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
