"""Spark-native analytics for payment, retail and food-delivery data.

The package is organised by layer:

* ``functions``  column expressions shared by many reports (text cleaning,
  calendar fields, safe ratios, correlation);
* ``sources``    typed table readers, CSV in and out, and the
  output store (tables, checkpoints, keyed upserts);
* ``operators``  reusable DataFrame operators (latest row per key, interval
  joins, calendars, exact and approximate statistics, regression);
* ``plans``      the business analyses as ``DataFrame -> DataFrame`` functions;
* ``streaming``  Structured Streaming jobs over the payment and order feeds;
* ``jobs``       one function per report, taking ``(spark, data_dir)``: it
  reads the input tables from ``data_dir``, runs the plan and writes any
  table the report maintains.
"""

__version__ = "0.4.0"
