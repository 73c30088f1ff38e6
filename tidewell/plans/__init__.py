"""End-to-end jobs and named queries. Every query takes ``(spark, data_dir)`` and returns a
DataFrame over the tables stored in ``data_dir``."""

import datetime as dt

# Run time used by the named queries when none is given: the daily batch after the last order day.
DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Reference time of "last day" reports: the start of the last day of readings.
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
