"""shopwindow: hourly product-view analytics for storefront clickstreams on Spark.

The library counts product views in one-hour event-time windows with the same
DataFrame code in batch and Structured Streaming, keeps the result as a
restart-safe snapshot table, and derives the dashboard's reports from it
(rankings, headline figures, share of views, trends, an hour-of-day profile and
CSV exports).

Layout:

* ``functions``  column expressions: time parsing, lenient counts, JSON wire codec
* ``sources``    readers for the event log, broker records, catalog and snapshot
* ``operators``  DataFrame -> DataFrame transforms shared by batch and streaming
* ``sinks``      the versioned snapshot store, catalog table and CSV report writers
* ``streaming``  streaming counters and the long-running jobs built on them
* ``plans``      ready-made queries over a folder of tables, one function each
"""

__version__ = "0.1.0"
