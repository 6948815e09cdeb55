"""City traffic settings, used as default parameter values by the operators."""

from datetime import timedelta
from decimal import Decimal

# Time zone for day and hour boundaries, independent of the Spark session time zone.
TIME_ZONE = "Asia/Colombo"

# Congestion index: (vehicles / CAPACITY) * (1 - mean speed / SPEED_LIMIT) per sensor and window.
WINDOW_DURATION = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=10)
CAPACITY = 150
SPEED_LIMIT = 60
CONGESTION_THRESHOLD = Decimal("0.6")

# How far event time may be ahead of arrival time before the sensor's clock is considered skewed.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=1)

# Speeds in km/h below which a reading raises an alert or is shown as slow.
CRITICAL_SPEED_THRESHOLD = 10
SLOW_SPEED_THRESHOLD = 15

# Police deployment: the minimum score for deploying officers, and the two possible actions.
DEPLOYMENT_THRESHOLD = 6
DEPLOY = "DEPLOY POLICE"
MONITOR = "MONITOR"

# Valid ranges for sensor readings (inclusive).
VALID_COUNT_RANGE = (0, 150)
VALID_SPEED_RANGE = (0, 150)

# Table schema limits: the maximum sensor id length, and the speed that would round to 1000.00.
MAX_ID_LENGTH = 50
SPEED_OVERFLOW = 999.995

# Number of alerts in the dashboard feed, and the retention period for readings.
FEED_LENGTH = 10
RETENTION_DAYS = 30

# Broker topics, and live-stream trigger intervals for individual events and window aggregates.
RAW_TOPIC = "traffic-raw"
CRITICAL_TOPIC = "traffic-critical"
EVENT_TRIGGER = timedelta(seconds=10)
WINDOW_TRIGGER = timedelta(minutes=1)
