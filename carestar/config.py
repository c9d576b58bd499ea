"""Warehouse-wide constants.

Every operator takes its run time explicitly (``as_of``); nothing reads the wall
clock, so a rerun with the same inputs produces the same tables.
"""

import datetime as _dt

# Default run date of the cleansing rules and of first gold runs.
DEFAULT_AS_OF = _dt.date(2026, 7, 1)

# Start of the first version of every type-2 dimension key.
EPOCH = _dt.datetime(2024, 1, 1, 0, 0, 0)

# Open end of the current version of a type-2 dimension key.
END_OF_TIME = _dt.datetime(9999, 12, 31, 0, 0, 0)

# Largest number of rows a dimension may have to be shipped to every task
# (broadcast join). Larger dimensions are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_ROWS_CONF = "carestar.broadcast.maxRows"

# Batch ids are YYYYMMDD * 1000 + loader number.
BATCH_DAY_DIVISOR = 1000


def to_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def to_datetime(value) -> _dt.datetime:
    """Accept a date, datetime or ISO text and return a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))
