"""Pageview jobs. Each pageview has an event time ``ts`` and a recorded arrival time ``proc_time``."""

from millrace.functions.times import DAY, SECOND

# How far a pageview's event time may lag the maximum seen so far before the pageview is considered late.
WATERMARK_DELAY = 5 * SECOND
# Watermark delay for arrival times, which are out of order only when files are delivered long after being recorded.
ARRIVAL_DELAY = DAY
