"""Pick one row per key by an ordering: the newest record, the first receipt.

Implemented as an aggregate of ``max``/``min`` over a struct whose leading
fields are the ordering columns.  The aggregate combines map-side, so a key
with millions of copies shrinks to one row per task before the shuffle;
nothing is joined back on the (possibly hot) key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_vl_pick"))
    return picked.select(*keys, *[F.col(f"_vl_pick.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    Ties on ``order`` go to the row greatest in the remaining columns, so the
    choice is repeatable.  Column order and values are unchanged.
    """
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple."""
    return _pick(df, keys, order, largest=False)
