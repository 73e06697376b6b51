"""Layer roots and dated snapshot names.

A lake has one root per layer: incoming, bronze, silver and gold.  On a
cluster each is a Hadoop-compatible URI (object store or HDFS).  A dated
snapshot is the folder ``<dataset>/snapshot_date=<YYYY-MM-DD>``: the date is
in the folder name, not in the rows.  Using Spark's partition folder form
lets one job write or replace many dates (dynamic partition overwrite) and
lets a reader of one date prune every other folder.  Readers and writers
both build names here, so they can never disagree on a spelling.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """One root URI per layer."""

    incoming: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """A lake whose four layers are sibling folders of ``root``."""
        root = root.rstrip("/")
        return cls(f"{root}/incoming", f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    def path(self, layer: str, *parts: str) -> str:
        base = getattr(self, layer)
        return "/".join([base.rstrip("/"), *parts])


SNAPSHOT_COLUMN = "snapshot_date"
# Appends that can be redone each have a folder of this key inside their snapshot.
RUN_COLUMN = "run_id"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_name(run_date: dt.date) -> str:
    """Folder name of the snapshot of ``run_date``: ``snapshot_date=<YYYY-MM-DD>``."""
    return f"{SNAPSHOT_COLUMN}={as_date(run_date).isoformat()}"


def snapshot_path(dataset: str, run_date: dt.date) -> str:
    """Full path of the snapshot of ``run_date`` in a dated dataset."""
    return f"{dataset.rstrip('/')}/{snapshot_name(run_date)}"
