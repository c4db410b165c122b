"""Queries over a folder of stored tables (``<folder>/<table>.parquet``).

Every function takes ``(spark, folder, **parameters)``, reads only the tables
it needs with their fixed schemas, and returns a lazy DataFrame.  Parameters
default to the values the store is operated with; ``as_of`` defaults to the
end of the stored sample period, ``DEFAULT_AS_OF``.
"""

DEFAULT_AS_OF = "2026-04-01 00:00:00"
