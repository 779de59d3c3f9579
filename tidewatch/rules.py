"""Business rules: the thresholds, durations and message templates that define what the jobs report."""

from datetime import timedelta

# Temperature thresholds, in degrees Fahrenheit.
DEEP_COLD_F = 25.0
FREEZING_F = 32.0
HOT_F = 100.0

# Smoke density above which the level is high, and the labels for the two levels.
SMOKE_LIMIT = 0.8
HIGH = "HIGH"
LOW = "LOW"

# How long a streaming reading waits for an idle smoke feed before it is evaluated against the last known level.
SMOKE_IDLE_TIMEOUT = timedelta(seconds=5)

# Payment thresholds, in currency units, and the maximum interval from a small payment to a large one.
SMALL_PAYMENT = 1.0
LARGE_PAYMENT = 500.0
IMPLAUSIBLE_PAYMENT = 1e9
PAYMENT_SPAN = timedelta(minutes=1)

# Event-time defaults.
WATERMARK_DELAY = timedelta(seconds=5)
AVERAGE_WINDOW = timedelta(seconds=1)
COUNT_WINDOW = timedelta(seconds=10)
ALLOWED_LATENESS = timedelta(seconds=5)
MAX_JITTER = timedelta(seconds=7)
RISE_HORIZON = timedelta(milliseconds=500)

# Window sizes for long-term rollups; each is a multiple of the first.
ROLLUP_SIZES = (timedelta(seconds=10), timedelta(minutes=1), timedelta(hours=1))

# Alert templates, with {} for the sensor ID. Consumers match them exactly, including the missing spaces.
FIRE_MESSAGE = "Risk of fire!"
FREEZE_MESSAGE = "Freezing Alarm for{}"
LATE_MESSAGE = "*** late reading ***{}"
RISE_MESSAGE = "Temperature of sensor '{}' monotonically increased for 0.5 second."

# Format string for a reading: ID, epoch milliseconds and temperature.
READING_TEXT = "SensorReading(id={}, timestamp={}, temperature={})"

# Window firing labels.
FIRST_FIRING = "first"
LATER_FIRING = "update"

# Output names.
MAIN_OUTPUT = "main"
FREEZE_OUTPUT = "freezing-alarms"
LATE_OUTPUT = "side-output"
ALERT_SINK = "send-alerts"
QUARANTINE = "quarantine"
