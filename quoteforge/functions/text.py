"""Display and export text: money amounts, clock time and ISO-8601 timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteforge.functions.time import DAY_SECONDS, MICROS, col_of, micros


def grouped_amount(value: Column | str, places: int) -> Column:
    """A decimal rounded half away from zero to ``places``, with ',' between thousands.

    Works on the exact decimal (never a double), so large prices keep their cents.
    Rounding happens first, half away from zero, so the formatter's own rounding
    never applies.
    """
    return F.format_number(F.round(col_of(value), places), places)


def clock_time(ts: Column | str) -> Column:
    """``HH:mm:ss`` of the UTC wall clock, 24-hour, zero-padded."""
    secs = F.pmod(F.floor(micros(ts) / F.lit(MICROS)), F.lit(DAY_SECONDS))
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.when(col_of(ts).isNotNull(), F.concat_ws(":", hh, mm, ss))


def iso_utc(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC with exactly six fraction digits."""
    us = micros(ts)
    frac = F.lpad(F.pmod(us, F.lit(MICROS)).cast("string"), 6, "0")
    # Whole seconds rendered through a UTC conversion of the epoch seconds.
    day = F.date_from_unix_date(F.floor(us / F.lit(DAY_SECONDS * MICROS)).cast("int"))
    return F.when(
        col_of(ts).isNotNull(),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock_time(ts), F.lit("."), frac, F.lit("Z")),
    )
