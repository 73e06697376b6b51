"""Reusable DataFrame operators.

All of them are plain DataFrame compositions.  Those that need an order
inside a group (neighbours, sessions, row numbers) never send a whole group
to one task: they range-partition on the full sort key, so a group holding a
large share of the rows still spreads over many tasks.
"""

from vitalake.operators.ordering import number_rows, running_max, with_neighbors
from vitalake.operators.latest import first_per_key, latest_per_key
from vitalake.operators.dedup import collapse_repeats
from vitalake.operators.sessions import gap_sessions
from vitalake.operators.series import series_points, series_band, series_change, skip_leading_rows

__all__ = [
    "number_rows",
    "running_max",
    "with_neighbors",
    "first_per_key",
    "latest_per_key",
    "collapse_repeats",
    "gap_sessions",
    "series_points",
    "series_band",
    "series_change",
    "skip_leading_rows",
]
