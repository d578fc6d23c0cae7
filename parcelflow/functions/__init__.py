"""Column functions: typing, code labels, calendar parts and surrogate keys."""

from parcelflow.functions.calendar import add_days, day_name, day_of_week, iso_week, month_name, month_start
from parcelflow.functions.clock import clock_literal
from parcelflow.functions.cleaning import blank_to_null, keep_if_null, normalize_code, try_date, try_number
from parcelflow.functions.keys import NULL_MARKER, surrogate_key
from parcelflow.functions.labels import decode_age, decode_property_type, decode_tenure

__all__ = [
    "NULL_MARKER",
    "add_days",
    "blank_to_null",
    "clock_literal",
    "day_name",
    "day_of_week",
    "decode_age",
    "decode_property_type",
    "decode_tenure",
    "iso_week",
    "keep_if_null",
    "month_name",
    "month_start",
    "normalize_code",
    "surrogate_key",
    "try_date",
    "try_number",
]
