"""Lenient typing and tidying of landed text fields.

All functions map a Column to a Column and stay inside Spark's code generation.
Only U+0020 counts as a space: Spark's ``trim`` removes exactly that character, so
tabs and no-break spaces survive and make a value unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. \z is the very end; $ would allow a line feed after it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy-MM-dd, optionally followed by one space and HH:mm or HH:mm:ss.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_number(c: Column | str) -> Column:
    """Whole number from text, rounded half away from zero; null when not a number.

    Outer spaces are removed first. The regex guard rejects what Spark's cast would
    otherwise accept (tabs, ``NaN``); the decimal cast rounds half up and yields null
    on overflow of 38 digits.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,0)"))


def try_date(c: Column | str) -> Column:
    """Calendar date from ``yyyy-MM-dd[ HH:mm[:ss]]`` text; null when not a real date.

    The cast alone accepts ``2025`` or ``2025-01-05 junk``, so the layout is checked by
    regex and only the date part is cast, which rejects impossible days.
    """
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def normalize_code(c: Column | str) -> Column:
    """Trim and upper-case a code. A blank stays '' rather than becoming null."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Trim free text and turn the empty result into null; case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def keep_if_null(new: Column | str, old: Column | str) -> Column:
    """The new value, or the old one when the new one is null (partial updates)."""
    return F.coalesce(_col(new), _col(old))
