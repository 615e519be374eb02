"""Restaurant order, loyalty and delivery analytics on Spark.

The package turns the raw operational exports of a restaurant group (till
purchases, loyalty enrolments, pizza order lines, courier dispatch rows and
customer ratings) into cleaned tables and reports. Every report is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on a laptop or on a cluster.

Sub-packages:

- ``sources``: typed reads of the raw tables and versioned table storage.
- ``functions``: column expressions for the messy raw text (sentinels, unit
  suffixes, id lists, customer keys).
- ``operators``: relational helpers Spark lacks as one call (skew-safe top-1
  per group, null-aware anti-join, dense serial ids, size-checked broadcast).
- ``plans``: the cleaning pipeline and every report.
- ``streaming``: incremental versions of the cleaning and running counters.
- ``jobs``: one function per report taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
