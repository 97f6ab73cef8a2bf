"""railpulse: railway punctuality analytics on Apache Spark.

The library turns raw train-stop and station feeds into cleaned (silver)
tables, a star schema (date and station dimensions, a stop fact) and a set
of punctuality, delay, cancellation, platform, network and data-quality
reports.  Every transformation is a DataFrame or Column function so that
Catalyst can push filters into Parquet scans, prune columns and plan
partial aggregation; I/O sits at the edges in ``sources`` and ``plans``.

Layout:

* ``functions``  Column-level rules (flag parsing, delay bands, calendar parts).
* ``sources``    readers for the raw inputs (Parquet tables, CSV deliveries, text lines).
* ``operators``  DataFrame-to-DataFrame building blocks and reports.
* ``plans``      runnable jobs ``(spark, source_dir) -> DataFrame`` and table writers.
* ``streaming``  Structured Streaming versions of ingestion and running counts.
"""

__version__ = "0.1.0"
