"""Structured Streaming jobs over the lake's feeds.

Every job reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder, and can be stopped and restarted without
losing or repeating records.  ``trigger(availableNow=True)`` processes what
has landed and stops, which suits scheduled runs; a continuous trigger works
the same way.
"""

from vitalake.streaming.donation_counts import run_daily_counts, start_daily_counts
from vitalake.streaming.hourly_counts import run_hourly_counts, start_hourly_counts
from vitalake.streaming.indicator_silver import run_silver_stream, start_silver_stream

__all__ = [
    "run_daily_counts",
    "start_daily_counts",
    "run_hourly_counts",
    "start_hourly_counts",
    "run_silver_stream",
    "start_silver_stream",
]
