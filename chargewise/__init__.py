"""Storage sizing and cost chargeback for data-platform accounts, as Spark jobs.

The library turns daily storage usage, metered compute credits and catalog
metadata into a priced report per customer database.  Every step is a
DataFrame transformation: the heavy work (deduplication, daily rollups,
table sizing, joins) runs on the cluster, and only table locations and a
handful of scalar parameters ever reach the driver.

Layout:

* ``functions``  Column expressions: exact rounding, name parsing, periods, row text.
* ``sources``    Readers and writers: input tables, user tables, ratio cache, CSV, legacy files.
* ``operators``  DataFrame -> DataFrame building blocks grouped by subject.
* ``plans``      End-to-end jobs taking ``(spark, data_dir)``; one per report or audit.
* ``streaming``  Structured Streaming versions of the metering and storage feeds.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
