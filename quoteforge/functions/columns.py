"""Keeping expensive derived columns computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame, columns: list[str]) -> DataFrame:
    """Make ``columns`` values that later filters read, not expressions they re-run.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, substituting their defining expressions into the filter.  For a
    column derived by parsing JSON that means parsing again per row, for every
    filter.  Emitting the columns through a one-row ``inline`` generator keeps
    them as computed values: a filter on a generator's output stays above it.
    """
    keep = [c for c in df.columns if c not in columns]
    one = F.inline(F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(*keep, one).select(*df.columns)
