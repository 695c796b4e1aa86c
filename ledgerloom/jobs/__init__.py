"""Report jobs: one function per report, each taking ``(spark, data_dir)``.

A job reads the input tables from ``data_dir``, runs the analysis in
``ledgerloom.plans`` and, where the report maintains a table, writes it to the
output store (see ``ledgerloom.sources.store``). It returns the report as a
DataFrame; nothing is collected to the driver.
"""
