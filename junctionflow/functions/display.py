"""Dashboard strings, formatted here so that they are the same in every browser and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.functions.clock import format_local_time


def display_name(sensor_id: Column) -> Column:
    """Expand only the first capital J, so `J5_JETTY` becomes `Junction 5_JETTY`."""
    return F.regexp_replace(sensor_id, "^([^J]*)J", "$1Junction ")


def speed_text(speed: Column) -> Column:
    """Format a stored speed with one decimal place and its unit, like `9.5 km/h`."""
    return F.concat(F.round(speed, 1).cast("string"), F.lit(" km/h"))


def format_time_of_day(time: Column, zone: str = TIME_ZONE) -> Column:
    """Format the local time of day, like `08:15:02`."""
    return format_local_time(time, "HH:mm:ss", zone)


def format_datetime(time: Column, zone: str = TIME_ZONE) -> Column:
    """Format the local date and time, like `2025-03-13 08:15:02`."""
    return format_local_time(time, "yyyy-MM-dd HH:mm:ss", zone)


def hour_label(hour: Column, padded: bool = True) -> Column:
    """Format an hour as `07:00` for tables, or unpadded as `7:00` for chart axes."""
    return F.format_string("%02d:00" if padded else "%d:00", hour)
