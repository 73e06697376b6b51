"""A stored table kept current by merging ordered batches, restartable.

The table lives under a root folder as committed versions.  Each merge
writes the new state to a fresh folder, then records a commit entry (version
number, folder, batch label) in ``_log``.  A batch whose label is in the log
is never applied again; a merge interrupted before its commit entry leaves
only an unreferenced folder, and the batch is redone on restart.  Nothing is
ever deleted, so a reader of the last committed version is never disturbed.

Merges must be idempotent orderings such as "keep the newest record per
key", which is what the lake's current tables use.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType


class VersionedTable:
    """Committed versions of one table plus a log of applied batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_log"

    # -- file system helpers (metadata only; data goes through Spark) ---------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: a temporary name, then a rename."""
        jvm = self.spark.sparkContext._jvm
        target, fs = self._fs(path)
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.log_dir}/.pending-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, target):
            raise RuntimeError(f"could not commit {path}")

    def _read_text(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        p, fs = self._fs(path)
        stream = fs.open(p)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    # -- log ------------------------------------------------------------------

    def commits(self) -> list[dict]:
        """Commit entries in version order."""
        p, fs = self._fs(self.log_dir)
        if not fs.exists(p):
            return []
        entries = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.endswith(".json") and not name.startswith("."):
                entries.append(json.loads(self._read_text(status.getPath().toString())))
        return sorted(entries, key=lambda e: e["version"])

    def applied(self) -> set[str]:
        return {e["label"] for e in self.commits()}

    def current(self, schema: StructType | None = None) -> DataFrame | None:
        """The last committed version, or an empty frame (or None) before any commit."""
        entries = self.commits()
        if not entries:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(entries[-1]["path"])

    def commit(self, df: DataFrame, label: str) -> None:
        """Write ``df`` as the next version and record ``label`` as applied."""
        entries = self.commits()
        version = entries[-1]["version"] + 1 if entries else 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = {"version": version, "path": path, "label": label}
        self._write_text(f"{self.log_dir}/{version:08d}.json", json.dumps(entry))

    def record(self, label: str) -> None:
        """Record ``label`` as done without a new data version (a progress marker)."""
        entries = self.commits()
        version = entries[-1]["version"] + 1 if entries else 1
        entry = {"version": version, "path": entries[-1]["path"] if entries else "", "label": label}
        self._write_text(f"{self.log_dir}/{version:08d}.json", json.dumps(entry))

    # -- merging ----------------------------------------------------------------

    def merge_batches(
        self,
        batches: Iterable[tuple[str, DataFrame]],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        schema: StructType,
        stop_after: int | None = None,
    ) -> int:
        """Merge ``(label, batch)`` pairs in order, skipping labels already applied.

        ``merge(stored, batch)`` returns the new stored state.  ``stop_after``
        stops after that many merges in this call (a planned stop); calling
        again resumes with the next unapplied batch.  Returns merges done.
        """
        done = self.applied()
        merged = 0
        for label, batch in batches:
            if label in done:
                continue
            if stop_after is not None and merged >= stop_after:
                break
            stored = self.current(schema)
            self.commit(merge(stored, batch), label)
            merged += 1
        return merged

    def merge_in_order(
        self,
        source: DataFrame,
        batch_col: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        empty_schema: StructType,
        batches: int = 4,
        stop_after: int | None = None,
    ) -> int:
        """Merge the rows of ``source`` that no earlier call merged, in order of ``batch_col``.

        A date column is tracked date by date: every date not yet merged is
        pending, also one that arrives after later dates.  A numeric column is
        a sequence: rows above the highest value merged are pending.  Pending
        rows are merged in up to ``batches`` consecutive ranges, and what a
        merge covers is committed with it.  Rows without a value are not merged.
        """
        done = [json.loads(label) for label in self.applied()]
        column = F.col(batch_col)
        if isinstance(source.schema[batch_col].dataType, DateType):
            merged_dates = {day for entry in done for day in entry["dates"]}
            # One row for each date reaches the driver.
            found = source.where(column.isNotNull()).select(column.cast("string")).distinct().collect()
            pending = sorted({r[0] for r in found} - merged_dates)
            step = max(1, -(-len(pending) // batches))
            spans = [pending[i : i + step] for i in range(0, len(pending), step)]
            pairs = [
                (json.dumps({"dates": span}), source.where(column.isin([F.lit(day).cast("date") for day in span])))
                for span in spans
            ]
        else:
            low = max((entry["through"] for entry in done), default=None)
            rows = source.where(column.isNotNull() if low is None else column > low)
            last = rows.agg(F.max(column)).first()[0]
            if last is None:
                return 0
            shares = [i / batches for i in range(1, batches)]
            cuts = sorted({*map(int, rows.approxQuantile(batch_col, shares, 0.001)), last})
            pairs = []
            for high in cuts:
                batch = source.where(column <= high)
                pairs.append((json.dumps({"through": high}), batch if low is None else batch.where(column > low)))
                low = high
        return self.merge_batches(pairs, merge, empty_schema, stop_after=stop_after)
