"""The run clock as a column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_literal(ts: dt.datetime) -> Column:
    """A wall-clock time as ``timestamp_ntz``, independent of any session time zone.

    The literal is built from its text, so neither the Python process's zone nor the
    session's ``spark.sql.session.timeZone`` can shift it.
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
