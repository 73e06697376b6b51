"""Text cleaning expressions for feed fields.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls out to Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace in the sense of the slug rule and of trimming: space, tab, line
# feed, vertical tab, form feed and carriage return (Java's \s class).
WHITESPACE = " \t\n\x0b\f\r"
# Characters the slug rule deletes.
_SLUG_DELETED = "()<>%"

# A decimal number: optional sign, digits with an optional decimal point,
# optional exponent.  Anything else (thousands separators, NaN, Infinity,
# Java type suffixes such as 1d) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_slug(c: Column | str) -> Column:
    """Partition key of an indicator label.

    Whitespace and hyphens become ``_``; then ``( ) < > %`` are deleted; then
    each run of ``_`` becomes one ``_``.  Case, other punctuation, no-break
    spaces and en dashes stay; nothing is trimmed.  NULL stays NULL.  The
    first two steps touch disjoint characters, so one ``translate`` does
    both; only the run collapse needs a regular expression.
    """
    mapped = F.translate(_col(c), WHITESPACE + "-" + _SLUG_DELETED, "_" * (len(WHITESPACE) + 1))
    return F.regexp_replace(mapped, "_{2,}", "_")


def trim_space(c: Column | str) -> Column:
    """Drop surrounding whitespace (space, tab, line breaks, form feed)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty or only whitespace."""
    return _col(c).isNotNull() & (trim_space(c) == "")


def _number_text(c: Column | str) -> tuple[Column, Column]:
    t = trim_space(c)
    return t.rlike(NUMBER_PATTERN), t.try_cast("double")


def parse_number(c: Column | str) -> Column:
    """Read text as a decimal number; NULL for anything that is not one.

    Surrounding whitespace is dropped first.  Infinite results are NULL.
    """
    ok, d = _number_text(c)
    return F.when(ok & (F.abs(d) < F.lit(float("inf"))), d)


def to_int(c: Column | str) -> Column:
    """Truncate a number written as text to a 32-bit integer.

    ``'98.7'`` gives 98, ``'-1.9'`` gives -1, ``' 42 '`` 42 and ``'1e3'``
    1000.  Junk, NaN, infinities and values outside the 32-bit range give
    NULL; the expression never raises, with ANSI mode on or off (an
    in-range double casts to int by truncation toward zero).
    """
    ok, d = _number_text(c)
    in_range = (d > F.lit(_INT_MIN - 1)) & (d < F.lit(_INT_MAX + 1))
    return F.when(ok & in_range, d.cast("int"))


def upper_trimmed(c: Column | str) -> Column:
    """Value without surrounding whitespace, in upper case."""
    return F.upper(trim_space(c))


def lower_trimmed_or_null(c: Column | str) -> Column:
    """Trimmed, lower-cased value; an empty result becomes NULL."""
    t = F.lower(trim_space(c))
    return F.when(t != "", t)


def normal_label(c: Column | str) -> Column:
    """Normal form of a label for grouping spelling variants.

    Unicode NFKC; en dash, em dash and minus sign read as ``-``; each run of
    whitespace (no-break space included) becomes one space; surrounding
    spaces go; Unicode lower case.  Spark has no NFKC expression, so this is
    an Arrow-batched pandas UDF; callers apply it to distinct labels only.
    The function body is nested so it ships to executors by value.
    """
    dashes = {"\u2013": "-", "\u2014": "-", "\u2212": "-"}

    def normalize(labels: pd.Series) -> pd.Series:
        import re
        import unicodedata

        table = str.maketrans(dashes)
        run = re.compile(r"\s+")

        def one(value):
            if value is None:
                return None
            text = unicodedata.normalize("NFKC", value).translate(table)
            return run.sub(" ", text).strip(" ").lower()

        return labels.map(one)

    return F.pandas_udf(normalize, "string")(_col(c))
