"""tickstack: batch and streaming jobs for stock-market bars and intraday ticks on Apache Spark.

The package turns landed vendor quotes and trades into keyed JSON messages, flattens message
topics back into typed records, archives daily bars, ranks each day's bars by return and builds
search-index documents.  Every operator is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function built from Spark's own expressions, so Catalyst plans whole jobs.

Layout:

* ``functions``  column expressions: time parsing, price scaling, returns, JSON payloads
* ``operators``  DataFrame transforms: dedup, ranking, tick thinning, packing, reports
* ``sources``    readers for landed tables, the bar archive and message topics
* ``sinks``      writers for topics, the archive, snapshots and the search index
* ``plans``      the batch jobs, each a function of ``(spark, data_dir)``
* ``streaming``  the Structured Streaming jobs
* ``market``, ``schemas``, ``workspace``  exchange settings, declared schemas, shared folders

``python -m tickstack --list`` lists the jobs the command line can run.
"""

from tickstack.market import Market, DEFAULT_MARKET

__all__ = ["Market", "DEFAULT_MARKET"]
__version__ = "0.1.0"
