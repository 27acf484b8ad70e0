"""Column expressions shared by the cleaning, metric and report operators."""

from playtrail.functions.calendar import calendar_columns
from playtrail.functions.numbers import (
    half_up_decimal,
    is_finite,
    ratio_hundredths,
    read_number,
)
from playtrail.functions.rowkey import raw_row_key
from playtrail.functions.timeparse import (
    TIME_LAYOUTS,
    layout_index,
    parse_event_time,
)

__all__ = [
    "TIME_LAYOUTS",
    "calendar_columns",
    "half_up_decimal",
    "is_finite",
    "layout_index",
    "parse_event_time",
    "ratio_hundredths",
    "raw_row_key",
    "read_number",
]
