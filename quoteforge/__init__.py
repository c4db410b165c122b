"""quoteforge: a Spark-native store for market-price time series.

Spot quotes and price histories land as JSON responses.  They are validated,
routed to bronze tables or quarantine, merged into one deduplicated silver
series per asset with an implied USD/BRL rate, and downsampled to 2-hour,
4-hour and daily rollups.  Gap detection, backfill, data-quality checks,
serving queries and run monitoring sit on top.

Layout:

* ``functions``  column expressions (JSON access, time buckets, rounding, text)
* ``sources``    readers and writers (landed responses, layer tables)
* ``operators``  pure DataFrame -> DataFrame transformations
* ``plans``      read-and-transform queries over a table folder
* ``jobs``       batch jobs that write (ingest, rebuild, backfill, recovery)
* ``streaming``  Structured Streaming versions of ingest and rollups
"""

from quoteforge.session import configure

__all__ = ["configure"]
