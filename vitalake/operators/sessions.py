"""Gap-based sessions: split each group's timeline where gaps exceed a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.ordering import number_rows, with_neighbors


def micros_between(start, end):
    """Microseconds from ``start`` to ``end``; time-zone free for timestamp_ntz."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def gap_sessions(
    df: DataFrame,
    group_by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    """One row per session: group columns, session_no, session_start, session_end, rows.

    A session starts at a group's first row and wherever the gap from the
    previous row exceeds ``max_gap_seconds``; a gap of exactly the limit
    continues it.  Starts and ends are found from row neighbours; the k-th
    start and the k-th end (globally, in row order) bound the same session,
    so sessions are paired by a join on a unique number rather than by
    gathering a group's rows in one task.
    """
    base = df.select(*group_by, time_col, *tiebreak)
    # Starts and ends both derive from the neighbour joins; compute them once.
    nb = with_neighbors(
        base, group_by, [time_col, *tiebreak], [time_col], previous=True, following=True, row_num="_vl_row"
    ).persist()
    limit = F.lit(int(max_gap_seconds) * 1_000_000)
    gap_before = micros_between(f"prev_{time_col}", time_col)
    gap_after = micros_between(time_col, f"next_{time_col}")
    starts = nb.where(~F.col("has_prev") | (gap_before > limit)).select(
        *group_by, F.col(time_col).alias("session_start"), F.col("_vl_row").alias("_vl_start_row")
    )
    ends = nb.where(~F.col("has_next") | (gap_after > limit)).select(
        F.col(time_col).alias("session_end"), F.col("_vl_row").alias("_vl_end_row")
    )
    starts = number_rows(starts, ["_vl_start_row"], name="_vl_k")
    ends = number_rows(ends, ["_vl_end_row"], name="_vl_k")
    sessions = starts.join(ends, "_vl_k")
    firsts = starts.groupBy(*group_by).agg(F.min("_vl_k").alias("_vl_k0"))
    sessions = sessions.join(firsts, list(group_by))
    return sessions.select(
        *group_by,
        (F.col("_vl_k") - F.col("_vl_k0") + 1).cast("int").alias("session_no"),
        "session_start",
        "session_end",
        (F.col("_vl_end_row") - F.col("_vl_start_row") + 1).alias("rows"),
    )
