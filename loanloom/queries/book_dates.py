"""Fixed business dates for the named queries. Jobs take dates as arguments and never read the system clock."""

from datetime import date

FIRST_MONTH_END_DATE = date(2025, 1, 31)
LAST_POSTED_DATE = date(2026, 2, 28)
LAST_CLOSE_DATE = date(2026, 3, 31)
NEXT_CLOSE_DATE = date(2026, 4, 30)
MONITORING_RUN_DATE = date(2026, 5, 1)
AS_OF = date(2026, 5, 4)
