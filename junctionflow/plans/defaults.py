"""Default timestamps, dates and junctions for the built-in queries."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from junctionflow.config import TIME_ZONE

NOW = datetime(2025, 3, 14, 19, 0, tzinfo=ZoneInfo(TIME_ZONE))
REPORT_DAY = date(2025, 3, 13)
FIRST_DAY = date(2025, 2, 3)
LAST_DAY = date(2025, 3, 14)
TRAINING_CUTOFF = datetime(2025, 3, 8, tzinfo=ZoneInfo(TIME_ZONE))
CRASH_TIME = datetime(2025, 3, 17, 0, 1, tzinfo=ZoneInfo(TIME_ZONE))
NIGHTLY_RUNS = tuple(
    datetime(2025, 3, day, 23, tzinfo=ZoneInfo(TIME_ZONE)) for day in (13, 14)
)
SELECTED_JUNCTIONS = ("J1_GRAND_ORLEVANE", "J0_UNKNOWN")
