"""Building blocks for the DuckDB check queries kept beside each report.

They restate the library's conventions in DuckDB SQL: Java's ``\\s`` class is
spelled out (RE2 has no vertical tab in ``\\s``), ``regexp_replace`` gets the
``'g'`` flag, and number parsing truncates explicitly.
"""

# Decimal number with optional sign, decimal point and exponent.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')"


def number(x: str) -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def to_int(x: str) -> str:
    d = number(x)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def slug(x: str) -> str:
    return (
        rf"regexp_replace(regexp_replace(regexp_replace({x}, '[\t\n\x0B\f\r -]', '_', 'g'), "
        rf"'[()<>%]', '', 'g'), '_+', '_', 'g')"
    )


def country(x: str) -> str:
    return f"upper({trim_ws(x)})"


def sex(x: str) -> str:
    return f"nullif(lower({trim_ws(x)}), '')"
