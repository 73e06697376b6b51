"""Normalisers for blood-group and rhesus spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.text import trim_space

# The four ABO blood groups.
BLOOD_GROUPS = ["O", "A", "B", "AB"]


def blood_group_norm(c: Column | str) -> Column:
    """Trimmed, upper-cased group if it is O, A, B or AB, else NULL."""
    g = F.upper(trim_space(c))
    return F.when(g.isin(*BLOOD_GROUPS), g)


def rhesus_norm(c: Column | str) -> Column:
    """``'+'`` for ``+``/``pos``, ``'-'`` for ``-``/``neg`` (trimmed, any case), else NULL."""
    r = F.lower(trim_space(c))
    return F.when(r.isin("+", "pos"), F.lit("+")).when(r.isin("-", "neg"), F.lit("-"))
