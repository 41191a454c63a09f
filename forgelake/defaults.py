"""Default reporting dates for the built-in queries, used unless the caller overrides them."""

from datetime import UTC, date, datetime

# Reference time for validating event timestamps. Fixed so that queries over an export are reproducible.
RUN_TIME = datetime(2026, 7, 14, tzinfo=UTC)

# Inclusive range of the date dimension.
CALENDAR_START = date(2026, 5, 1)
CALENDAR_END = date(2026, 12, 31)
CALENDAR = (CALENDAR_START, CALENDAR_END)

# Date used to spot-check the date dimension.
CHECK_DAY = date(2026, 6, 1)

# Inclusive range of fact dates that a refresh rebuilds.
REFRESH_START = date(2026, 7, 7)
REFRESH_END = date(2026, 7, 8)

# Date of the load to roll back.
BAD_LOAD_DATE = date(2026, 7, 8)

# Cohort month for comparing new and returning contributors.
COHORT_MONTH = date(2026, 6, 1)
